WITH names AS (
    SELECT menu_item_name, count(*) AS lines, rtrim(nfc_normalize(lower(menu_item_name)), ' ') AS item
    FROM pos_lines WHERE menu_item_name IS NOT NULL GROUP BY menu_item_name
)
SELECT item, menu_item_name, lines FROM names QUALIFY count(*) OVER (PARTITION BY item) > 1
