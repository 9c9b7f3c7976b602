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
),
sp AS (SELECT *, pos <= (9 * n) // 10 AS train FROM f),
lt AS (SELECT restaurant_id, arg_max(quantity, date) AS last_train FROM sp WHERE train GROUP BY restaurant_id),
te AS (
    SELECT sp.restaurant_id, CAST(sp.quantity AS DOUBLE) AS y, CAST(sp.quantity - lt.last_train AS DOUBLE) AS err
    FROM sp JOIN lt USING (restaurant_id) WHERE NOT sp.train
),
sc AS (
    SELECT restaurant_id, CAST(count(*) AS BIGINT) AS n_test, avg(abs(err)) AS mae, sqrt(avg(err * err)) AS rmse,
           CASE WHEN count(*) FILTER (WHERE y = 0 AND err <> 0) > 0 THEN NULL
                ELSE avg(abs(err / y) * 100) FILTER (WHERE NOT (y = 0 AND err = 0)) END AS mape
    FROM te GROUP BY restaurant_id
),
nt AS (SELECT restaurant_id, CAST(count(*) AS BIGINT) AS n_train FROM sp WHERE train GROUP BY restaurant_id)
SELECT restaurant_id, n_train, n_test, mae, rmse, mape FROM sc JOIN nt USING (restaurant_id)
