WITH d AS (
    SELECT date, CAST(coalesce(sum(quantity_sold), 0) AS DOUBLE) AS quantity,
           CAST(coalesce(sum(sales), 0) AS DOUBLE) AS revenue, avg(sentiment) AS sentiment
    FROM e GROUP BY date
),
m AS (
    SELECT 'quantity' AS measure, count(*) AS n, covar_pop(sentiment, quantity) AS cxy,
           var_pop(sentiment) AS vx, var_pop(quantity) AS vy
    FROM d WHERE quantity IS NOT NULL AND sentiment IS NOT NULL
    UNION ALL
    SELECT 'revenue', count(*), covar_pop(sentiment, revenue), var_pop(sentiment), var_pop(revenue)
    FROM d WHERE revenue IS NOT NULL AND sentiment IS NOT NULL
),
r AS (
    SELECT measure, CAST(n AS BIGINT) AS n, CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy / sqrt(vx * vy) END AS r FROM m
),
t AS (SELECT *, 0.5 AS al, (n - 2) / 2.0 AS be, r * r AS y FROM r),
p AS (
    SELECT measure, r,
        CASE WHEN r IS NULL THEN NULL
             WHEN n = 2 OR y = 0 THEN 1.0
             WHEN y >= 1 THEN 0.0
             ELSE 1 - (SELECT sum(exp(lgamma(t.al + t.be + k) - lgamma(t.al + 1 + k) - lgamma(t.be)
                                      + (t.al + k) * ln(t.y) + t.be * ln(1 - t.y)))
                       FROM range(0, 5000) g(k))
        END AS p_value
    FROM t
)
SELECT measure, r, p_value,
    CASE WHEN r IS NULL THEN NULL WHEN abs(r) > 0.7 THEN 'very strong' WHEN abs(r) > 0.5 THEN 'strong'
         WHEN abs(r) > 0.3 THEN 'moderate' WHEN abs(r) > 0.1 THEN 'weak' ELSE 'very weak' END AS strength,
    CASE WHEN r IS NULL THEN NULL WHEN r > 0 THEN 'positive' ELSE 'negative' END AS direction,
    CASE WHEN r IS NULL THEN NULL ELSE p_value < 0.05 END AS significant,
    CASE WHEN r IS NULL THEN NULL ELSE p_value < 0.05 AND abs(r) > 0.3 END AS relevant,
    CASE WHEN r IS NULL THEN NULL ELSE abs(r) > 0.5 END AS high_impact
FROM p
