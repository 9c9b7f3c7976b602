WITH t AS (
    SELECT restaurant_type, avg(quantity_sold) AS mean, stddev_samp(quantity_sold) AS std
    FROM e WHERE restaurant_type IS NOT NULL GROUP BY restaurant_type
),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY mean DESC NULLS LAST, restaurant_type) AS INTEGER) AS rank FROM t)
SELECT rank, restaurant_type, mean, std, rank = 1 AS is_best, rank = max(rank) OVER () AS is_worst FROM r
