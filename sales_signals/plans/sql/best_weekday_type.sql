SELECT restaurant_type, dayname(date) AS day_name, CAST(coalesce(sum(sales), 0) AS DECIMAL(38, 2)) AS sales
FROM e WHERE restaurant_type IS NOT NULL GROUP BY 1, 2
ORDER BY sales DESC, day_name, restaurant_type LIMIT 1
