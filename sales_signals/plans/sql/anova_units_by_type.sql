WITH r AS (
    SELECT restaurant_type AS g, CAST(quantity_sold AS DOUBLE) AS y FROM e
    WHERE restaurant_type IS NOT NULL AND quantity_sold IS NOT NULL
),
gs AS (SELECT g, count(*) AS ni, avg(y) AS mi, var_pop(y) * count(*) AS m2 FROM r GROUP BY g),
c AS (SELECT *, sum(ni * mi) OVER () / sum(ni) OVER () AS gm FROM gs),
a AS (SELECT count(*) AS k, sum(ni) AS n, sum(m2) AS ssw, sum(ni * (mi - gm) * (mi - gm)) AS ssb FROM c),
f AS (
    SELECT CAST(k AS BIGINT) AS groups, CAST(n AS BIGINT) AS n,
           CASE WHEN k >= 2 AND n - k >= 1 AND ssw > 0 THEN (ssb / (k - 1)) / (ssw / (n - k)) END AS f,
           (k - 1) / 2.0 AS al, (n - k) / 2.0 AS be
    FROM a
),
-- upper tail of F(d1, d2) = I(d2 / (d2 + d1 f); d2 / 2, d1 / 2) = 1 - I(y; d1 / 2, d2 / 2), y = d1 f / (d2 + d1 f).
t AS (SELECT *, CASE WHEN f IS NOT NULL THEN 2 * al * f / (2 * be + 2 * al * f) END AS y FROM f),
p AS (
    SELECT groups, n, f,
        CASE WHEN f IS NULL THEN NULL WHEN y = 0 THEN 1.0 WHEN y >= 1 THEN 0.0
             ELSE 1 - (SELECT sum(exp(lgamma(t.al + t.be + k) - lgamma(t.al + 1 + k) - lgamma(t.be)
                                      + (t.al + k) * ln(t.y) + t.be * ln(1 - t.y)))
                       FROM range(0, 5000) g(k))
        END AS p_value
    FROM t
)
SELECT groups, n, f, p_value, p_value < 0.05 AS significant FROM p
