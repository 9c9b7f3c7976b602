WITH s AS (
    SELECT 'meal_type' AS dimension, meal_type AS value, CAST(sales AS DOUBLE) AS y FROM e WHERE meal_type IS NOT NULL AND sales IS NOT NULL
    UNION ALL SELECT 'restaurant_type', restaurant_type, CAST(sales AS DOUBLE) FROM e WHERE restaurant_type IS NOT NULL AND sales IS NOT NULL
    UNION ALL SELECT 'has_promotion', CAST(has_promotion AS VARCHAR), CAST(sales AS DOUBLE) FROM e WHERE has_promotion IS NOT NULL AND sales IS NOT NULL
    UNION ALL SELECT 'weather_condition', weather_condition, CAST(sales AS DOUBLE) FROM e WHERE weather_condition IS NOT NULL AND sales IS NOT NULL
),
gs AS (SELECT dimension, value, count(*) AS ni, avg(y) AS mi, var_pop(y) * count(*) AS m2 FROM s GROUP BY dimension, value),
c AS (SELECT *, sum(ni * mi) OVER (PARTITION BY dimension) / sum(ni) OVER (PARTITION BY dimension) AS gm FROM gs),
a AS (SELECT dimension, count(*) AS k, sum(ni) AS n, sum(m2) AS ssw, sum(ni * (mi - gm) * (mi - gm)) AS ssb FROM c GROUP BY dimension),
f AS (
    SELECT dimension, CAST(k AS BIGINT) AS groups, CAST(n AS BIGINT) AS n,
           CASE WHEN k >= 2 AND n - k >= 1 AND ssw > 0 THEN (ssb / (k - 1)) / (ssw / (n - k)) END AS f,
           (k - 1) / 2.0 AS al, (n - k) / 2.0 AS be
    FROM a
),
t AS (SELECT *, CASE WHEN f IS NOT NULL THEN 2 * al * f / (2 * be + 2 * al * f) END AS y FROM f),
p AS (
    SELECT dimension, groups, n, f,
        CASE WHEN f IS NULL THEN NULL WHEN y = 0 THEN 1.0 WHEN y >= 1 THEN 0.0
             ELSE 1 - (SELECT sum(exp(lgamma(t.al + t.be + k) - lgamma(t.al + 1 + k) - lgamma(t.be)
                                      + (t.al + k) * ln(t.y) + t.be * ln(1 - t.y)))
                       FROM range(0, 5000) g(k))
        END AS p_value
    FROM t
)
SELECT dimension, groups, n, f, p_value, p_value < 0.05 AS significant FROM p
