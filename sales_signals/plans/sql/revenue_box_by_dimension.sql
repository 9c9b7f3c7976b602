WITH r AS (
    SELECT unnest(['meal_type', 'restaurant_type', 'has_promotion', 'weather_condition']) AS dimension,
           unnest([meal_type, restaurant_type, has_promotion::VARCHAR, weather_condition]) AS value,
           sales
    FROM e WHERE sales IS NOT NULL
),
-- Six decimals hold any quartile of two-decimal amounts exactly.
q AS (
    SELECT dimension, value, count(*) AS n,
           quantile_cont(sales::DOUBLE, 0.25)::DECIMAL(30, 6) AS q1, quantile_cont(sales::DOUBLE, 0.5) AS median,
           quantile_cont(sales::DOUBLE, 0.75)::DECIMAL(30, 6) AS q3
    FROM r WHERE value IS NOT NULL GROUP BY ALL
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT dimension, value, any_value(n), any_value(q1), any_value(median), any_value(q3),
       min(sales) FILTER (sales >= lo), max(sales) FILTER (sales <= hi), count(*) FILTER (sales < lo OR sales > hi)
FROM r JOIN f USING (dimension, value) GROUP BY ALL
