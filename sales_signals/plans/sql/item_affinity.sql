WITH latest AS (
    SELECT * FROM pos_lines
    QUALIFY row_number() OVER (PARTITION BY ticket_id, line_no ORDER BY loaded_at DESC) = 1
),
basket AS (
    SELECT DISTINCT ticket_id, rtrim(nfc_normalize(lower(menu_item_name)), ' ') AS item
    FROM latest WHERE menu_item_name IS NOT NULL AND coalesce(quantity_sold, 1) > 0
),
held AS (SELECT item, count(*) AS n FROM basket GROUP BY item),
pairs AS (
    SELECT a.item AS item_a, b.item AS item_b, count(*) AS tickets
    FROM basket a JOIN basket b ON a.ticket_id = b.ticket_id AND a.item < b.item GROUP BY ALL
),
total AS (SELECT count(DISTINCT ticket_id) AS n FROM basket)
SELECT item_a, item_b, tickets, tickets / t.n, tickets / a.n, tickets / b.n, (tickets / a.n) / (b.n / t.n)
FROM pairs JOIN held a ON item_a = a.item JOIN held b ON item_b = b.item, total t
