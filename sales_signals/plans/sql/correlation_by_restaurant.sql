WITH d AS (
    SELECT restaurant_id, date, CAST(coalesce(sum(quantity_sold), 0) AS DOUBLE) AS quantity,
           CAST(coalesce(sum(sales), 0) AS DOUBLE) AS revenue, avg(sentiment) AS sentiment
    FROM e WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id, date
),
m AS (
    SELECT restaurant_id, 'quantity' AS measure, count(*) AS n, covar_pop(sentiment, quantity) AS cxy,
           var_pop(sentiment) AS vx, var_pop(quantity) AS vy
    FROM d GROUP BY restaurant_id
    UNION ALL
    SELECT restaurant_id, 'revenue', count(*), covar_pop(sentiment, revenue), var_pop(sentiment), var_pop(revenue)
    FROM d GROUP BY restaurant_id
),
r AS (
    SELECT restaurant_id, measure, CAST(n AS BIGINT) AS n,
           CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy / sqrt(vx * vy) END AS r FROM m
),
t AS (SELECT *, 0.5 AS al, (n - 2) / 2.0 AS be, r * r AS y FROM r)
SELECT restaurant_id, measure, n, r,
    CASE WHEN r IS NULL THEN NULL
         WHEN n = 2 OR y = 0 THEN 1.0
         WHEN y >= 1 THEN 0.0
         ELSE 1 - (SELECT sum(exp(lgamma(t.al + t.be + k) - lgamma(t.al + 1 + k) - lgamma(t.be)
                                  + (t.al + k) * ln(t.y) + t.be * ln(1 - t.y)))
                   FROM range(0, 5000) g(k))
    END AS p_value
FROM t
