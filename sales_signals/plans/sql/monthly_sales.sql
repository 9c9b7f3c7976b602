SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(coalesce(sum(sales), 0) AS DECIMAL(38, 2)) AS sales
FROM e GROUP BY 1
