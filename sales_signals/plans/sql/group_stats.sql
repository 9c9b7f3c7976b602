WITH s AS (
    SELECT 'meal_type' AS dimension, meal_type AS value, sales FROM e WHERE meal_type IS NOT NULL
    UNION ALL SELECT 'restaurant_type', restaurant_type, sales FROM e WHERE restaurant_type IS NOT NULL
    UNION ALL SELECT 'has_promotion', CAST(has_promotion AS VARCHAR), sales FROM e WHERE has_promotion IS NOT NULL
    UNION ALL SELECT 'weather_condition', weather_condition, sales FROM e WHERE weather_condition IS NOT NULL
),
g AS (
    SELECT dimension, value, avg(CAST(sales AS DOUBLE)) AS mean, stddev_samp(CAST(sales AS DOUBLE)) AS std,
           CAST(count(sales) AS BIGINT) AS count, CAST(coalesce(sum(sales), 0) AS DECIMAL(38, 2)) AS total
    FROM s GROUP BY dimension, value
)
SELECT *, CAST(row_number() OVER (PARTITION BY dimension ORDER BY mean DESC NULLS LAST, value) AS INTEGER) AS rank FROM g
