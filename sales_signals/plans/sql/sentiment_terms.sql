WITH terms AS (
    SELECT date_trunc('month', date)::DATE AS month, unnest(hs) AS value, unnest(ts) AS term, len(hs) AS n, post
    FROM hits
)
SELECT month, term, count(DISTINCT post), count(*), sum(value / n) FROM terms GROUP BY month, term
