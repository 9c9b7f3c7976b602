WITH c AS (
    SELECT *, month(date) AS month, year(date) AS year, week(date) AS week FROM e
),
u AS (
    SELECT column_name, CAST(value AS DOUBLE) AS value FROM (
        UNPIVOT (SELECT CAST(ticket_id AS DOUBLE) AS ticket_id, CAST(line_no AS DOUBLE) AS line_no,
                        CAST(restaurant_id AS DOUBLE) AS restaurant_id, CAST(has_promotion AS DOUBLE) AS has_promotion,
                        CAST(actual_selling_price AS DOUBLE) AS actual_selling_price,
                        CAST(quantity_sold AS DOUBLE) AS quantity_sold, CAST(sales AS DOUBLE) AS sales,
                        sentiment, CAST(num_posts AS DOUBLE) AS num_posts, CAST(month AS DOUBLE) AS month,
                        CAST(year AS DOUBLE) AS year, CAST(week AS DOUBLE) AS week FROM c)
        ON COLUMNS(*) INTO NAME column_name VALUE value)
)
, o AS (SELECT *, min(value) OVER (PARTITION BY column_name) AS origin FROM u)
-- Distances from the least value keep the digits of large ids.
SELECT column_name, CAST(count(value) AS BIGINT) AS count, any_value(origin) + avg(value - origin) AS mean,
       stddev_samp(value - origin) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM o GROUP BY column_name
