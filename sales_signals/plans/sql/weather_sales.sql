WITH t AS (
    SELECT weather_condition, CAST(coalesce(sum(sales), 0) AS DECIMAL(38, 2)) AS sales
    FROM e WHERE weather_condition IS NOT NULL GROUP BY weather_condition
)
SELECT weather_condition, sales, CAST(row_number() OVER (ORDER BY sales DESC, weather_condition) AS INTEGER) AS rank FROM t
