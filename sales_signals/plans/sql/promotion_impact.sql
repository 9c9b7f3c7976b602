SELECT has_promotion,
       CASE has_promotion WHEN 1 THEN 'with promotion' WHEN 0 THEN 'without promotion' END AS promotion,
       CAST(coalesce(sum(sales), 0) AS DECIMAL(38, 2)) AS sales,
       CAST(coalesce(sum(quantity_sold), 0) AS BIGINT) AS quantity
FROM e WHERE has_promotion IS NOT NULL GROUP BY has_promotion
