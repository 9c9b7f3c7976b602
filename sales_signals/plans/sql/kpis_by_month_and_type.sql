SELECT date_trunc('month', date)::DATE, restaurant_type, coalesce(sum(sales), 0), coalesce(sum(quantity_sold), 0),
    avg(sentiment), count(DISTINCT menu_item_name)
FROM e WHERE restaurant_type IS NOT NULL GROUP BY ALL
