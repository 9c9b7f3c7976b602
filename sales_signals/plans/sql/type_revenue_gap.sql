WITH t AS (
    SELECT restaurant_type, CAST(coalesce(sum(sales), 0) AS DECIMAL(38, 2)) AS sales
    FROM e WHERE restaurant_type IS NOT NULL GROUP BY restaurant_type
),
b AS (SELECT restaurant_type, sales FROM t ORDER BY sales DESC, restaurant_type LIMIT 1),
w AS (SELECT restaurant_type, sales FROM t ORDER BY sales ASC, restaurant_type LIMIT 1)
SELECT (SELECT restaurant_type FROM b) AS best_type, (SELECT sales FROM b) AS best_sales,
       (SELECT restaurant_type FROM w) AS worst_type, (SELECT sales FROM w) AS worst_sales,
       CAST((SELECT sales FROM b) - (SELECT sales FROM w) AS DECIMAL(38, 2)) AS gap
