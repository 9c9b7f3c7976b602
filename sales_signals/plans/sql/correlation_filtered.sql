WITH d AS (
    SELECT date, CAST(coalesce(sum(sales), 0) AS DOUBLE) AS revenue,
           CAST(coalesce(sum(quantity_sold), 0) AS DOUBLE) AS quantity, avg(sentiment) AS sentiment
    FROM e
    WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-05-31'
      AND restaurant_type = 'Cafe' AND meal_type = 'Lunch' AND has_promotion = 1
    GROUP BY date
),
m AS (
    SELECT count(*) AS n, covar_pop(sentiment, revenue) AS cr, covar_pop(sentiment, quantity) AS cq,
           var_pop(sentiment) AS vx, var_pop(revenue) AS vr, var_pop(quantity) AS vq FROM d
),
r AS (
    SELECT CAST(n AS BIGINT) AS n,
           CASE WHEN n >= 2 AND vx > 0 AND vr > 0 THEN cr / sqrt(vx * vr) END AS r_revenue,
           CASE WHEN n >= 2 AND vx > 0 AND vq > 0 THEN cq / sqrt(vx * vq) END AS r_quantity
    FROM m
)
SELECT n, r_revenue, r_quantity,
    CASE WHEN r_revenue IS NULL THEN NULL WHEN abs(r_revenue) > 0.7 THEN 'very strong' WHEN abs(r_revenue) > 0.5 THEN 'strong'
         WHEN abs(r_revenue) > 0.3 THEN 'moderate' WHEN abs(r_revenue) > 0.1 THEN 'weak' ELSE 'very weak' END AS strength,
    CASE WHEN r_revenue IS NULL THEN NULL WHEN r_revenue > 0 THEN 'positive' ELSE 'negative' END AS direction,
    CASE WHEN r_revenue IS NULL THEN NULL ELSE abs(r_revenue) > 0.5 END AS high_impact
FROM r
