SELECT CAST(coalesce(sum(sales), 0) AS DECIMAL(38, 2)) AS total_sales,
       CAST(coalesce(sum(quantity_sold), 0) AS BIGINT) AS total_quantity,
       avg(sentiment) AS avg_sentiment,
       CAST(count(DISTINCT menu_item_name) AS BIGINT) AS unique_items
FROM e
