WITH v AS (
    SELECT DISTINCT 'restaurant_id' AS dimension, CAST(restaurant_id AS VARCHAR) AS value FROM e WHERE restaurant_id IS NOT NULL
    UNION SELECT DISTINCT 'restaurant_type', restaurant_type FROM e WHERE restaurant_type IS NOT NULL
    UNION SELECT DISTINCT 'meal_type', meal_type FROM e WHERE meal_type IS NOT NULL
)
SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS position FROM v
