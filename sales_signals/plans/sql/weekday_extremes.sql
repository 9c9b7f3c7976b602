WITH t AS (
    SELECT dayname(date) AS day_name, isodow(date) - 1 AS dow, CAST(coalesce(sum(sales), 0) AS DECIMAL(38, 2)) AS sales
    FROM e GROUP BY 1, 2
),
b AS (SELECT * FROM t ORDER BY sales DESC, dow LIMIT 1),
w AS (SELECT * FROM t ORDER BY sales ASC, dow LIMIT 1)
SELECT (SELECT day_name FROM b) AS best_day, (SELECT day_name FROM w) AS worst_day,
       CASE WHEN (SELECT sales FROM w) IS NULL THEN NULL
            WHEN (SELECT sales FROM w) > 0 THEN (CAST((SELECT sales FROM b) AS DOUBLE) / CAST((SELECT sales FROM w) AS DOUBLE) - 1) * 100
            ELSE 0.0 END AS variation_pct
