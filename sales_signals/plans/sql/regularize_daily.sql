WITH d AS (
    SELECT restaurant_id, date, CAST(coalesce(sum(quantity_sold), 0) AS BIGINT) AS quantity,
           CAST(coalesce(sum(sales), 0) AS DECIMAL(38, 2)) AS revenue
    FROM e WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id, date
),
s AS (
    SELECT restaurant_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM d GROUP BY restaurant_id
),
j AS (
    SELECT s.restaurant_id, s.date, d.quantity, d.revenue, d.date IS NULL AS filled
    FROM s LEFT JOIN d ON s.restaurant_id = d.restaurant_id AND s.date = d.date
)
SELECT restaurant_id, date,
       last_value(quantity IGNORE NULLS) OVER w AS quantity,
       last_value(revenue IGNORE NULLS) OVER w AS revenue,
       filled
FROM j
WINDOW w AS (PARTITION BY restaurant_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
