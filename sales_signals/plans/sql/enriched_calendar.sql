SELECT *, dayname(date) AS day_name, monthname(date) AS month_name, strftime(date, '%b') AS month_abbr,
       CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year, CAST(week(date) AS INTEGER) AS week
FROM e
