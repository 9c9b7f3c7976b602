SELECT restaurant_type,
       round_even(avg(quantity_sold), 2) AS mean,
       round_even(stddev_samp(quantity_sold), 2) AS std,
       CAST(count(quantity_sold) AS BIGINT) AS count,
       CAST(coalesce(sum(sales), 0) AS DECIMAL(38, 2)) AS sales
FROM e WHERE restaurant_type IS NOT NULL GROUP BY restaurant_type
