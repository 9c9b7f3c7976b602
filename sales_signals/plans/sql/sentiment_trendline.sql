WITH d AS (
    SELECT date, CAST(coalesce(sum(quantity_sold), 0) AS DOUBLE) AS quantity,
           CAST(coalesce(sum(sales), 0) AS DOUBLE) AS revenue, avg(sentiment) AS sentiment
    FROM e GROUP BY date
),
m AS (
    SELECT 'quantity' AS measure, count(*) AS n, covar_pop(sentiment, quantity) AS cxy, var_pop(sentiment) AS vx,
           var_pop(quantity) AS vy, avg(sentiment) AS mx, avg(quantity) AS my
    FROM d WHERE quantity IS NOT NULL AND sentiment IS NOT NULL
    UNION ALL
    SELECT 'revenue', count(*), covar_pop(sentiment, revenue), var_pop(sentiment), var_pop(revenue), avg(sentiment), avg(revenue)
    FROM d WHERE revenue IS NOT NULL AND sentiment IS NOT NULL
)
SELECT measure,
    CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
    CASE WHEN n >= 2 AND vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
    CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN (cxy * cxy) / (vx * vy) END AS r2
FROM m
