WITH d AS (SELECT date, CAST(coalesce(sum(quantity_sold), 0) AS BIGINT) AS q FROM e GROUP BY date)
SELECT avg(q) AS mean, stddev_samp(q) AS std,
       (SELECT date FROM d ORDER BY q DESC, date LIMIT 1) AS peak_date,
       (SELECT q FROM d ORDER BY q DESC, date LIMIT 1) AS peak,
       (SELECT date FROM d ORDER BY q ASC, date LIMIT 1) AS trough_date,
       (SELECT q FROM d ORDER BY q ASC, date LIMIT 1) AS trough
FROM d
