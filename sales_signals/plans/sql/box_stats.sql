WITH r AS (
    SELECT restaurant_type, CAST(quantity_sold AS DOUBLE) AS x FROM e
    WHERE restaurant_type IS NOT NULL AND quantity_sold IS NOT NULL
),
q AS (
    SELECT restaurant_type, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM r GROUP BY restaurant_type
),
w AS (
    SELECT q.restaurant_type, any_value(q.q1) AS q1, any_value(q.median) AS median, any_value(q.q3) AS q3,
           min(x) FILTER (WHERE x >= q.q1 - 1.5 * (q.q3 - q.q1) AND x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_low,
           max(x) FILTER (WHERE x >= q.q1 - 1.5 * (q.q3 - q.q1) AND x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
           CAST(count(*) FILTER (WHERE x < q.q1 - 1.5 * (q.q3 - q.q1) OR x > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
    FROM r JOIN q USING (restaurant_type) GROUP BY q.restaurant_type
)
SELECT w.*, (SELECT avg(x) FROM r) AS global_mean FROM w
