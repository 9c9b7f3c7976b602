WITH d AS (
    SELECT restaurant_id, date, CAST(coalesce(sum(quantity_sold), 0) AS BIGINT) AS quantity
    FROM e WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id, date
),
s AS (
    SELECT restaurant_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM d GROUP BY restaurant_id
),
j AS (
    SELECT s.restaurant_id, s.date, d.quantity FROM s LEFT JOIN d ON s.restaurant_id = d.restaurant_id AND s.date = d.date
),
f AS (
    SELECT restaurant_id, date,
           last_value(quantity IGNORE NULLS) OVER (PARTITION BY restaurant_id ORDER BY date
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS quantity,
           row_number() OVER (PARTITION BY restaurant_id ORDER BY date) AS pos,
           count(*) OVER (PARTITION BY restaurant_id) AS n
    FROM j
)
SELECT restaurant_id, date, quantity, CASE WHEN pos <= (9 * n) // 10 THEN 'train' ELSE 'test' END AS split FROM f
