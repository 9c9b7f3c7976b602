WITH t AS (
    SELECT menu_item_name, CAST(coalesce(sum(quantity_sold), 0) AS BIGINT) AS quantity
    FROM e WHERE menu_item_name IS NOT NULL GROUP BY menu_item_name
)
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, menu_item_name) AS INTEGER) AS rank, menu_item_name, quantity
FROM t QUALIFY rank <= 10
