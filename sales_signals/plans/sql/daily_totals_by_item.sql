SELECT menu_item_name, date,
       CAST(coalesce(sum(quantity_sold), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(sales), 0) AS DECIMAL(38, 2)) AS revenue
FROM e WHERE menu_item_name IS NOT NULL GROUP BY menu_item_name, date
