WITH t AS (
    SELECT meal_type, CAST(coalesce(sum(sales), 0) AS DECIMAL(38, 2)) AS sales
    FROM e WHERE meal_type IS NOT NULL GROUP BY meal_type
)
SELECT meal_type, sales,
       CASE WHEN sum(CAST(sales AS DOUBLE)) OVER () <> 0 THEN CAST(sales AS DOUBLE) / sum(CAST(sales AS DOUBLE)) OVER () END AS share,
       CAST(row_number() OVER (ORDER BY sales DESC, meal_type) AS INTEGER) AS rank
FROM t
