WITH t AS (
    SELECT isodow(date) - 1 AS dow, CAST(coalesce(sum(sales), 0) AS DECIMAL(38, 2)) AS sales FROM e GROUP BY 1
),
d AS (
    SELECT * FROM (VALUES ('Monday', 0), ('Tuesday', 1), ('Wednesday', 2), ('Thursday', 3), ('Friday', 4),
                          ('Saturday', 5), ('Sunday', 6)) AS d(day_name, day_of_week)
)
SELECT d.day_name, CAST(d.day_of_week AS INTEGER) AS day_of_week, t.sales FROM d LEFT JOIN t ON t.dow = d.day_of_week
