WITH classed AS (
    SELECT restaurant_id, CAST(actual_selling_price * quantity_sold AS DECIMAL(38, 2)) AS revenue,
        CASE WHEN date IS NULL THEN 'undated'
             WHEN row_number() OVER (PARTITION BY ticket_id, line_no, loaded_at, date IS NULL) > 1 THEN 'repeated'
             WHEN loaded_at < max(loaded_at) FILTER (date IS NOT NULL) OVER (PARTITION BY ticket_id, line_no) THEN 'superseded'
             ELSE 'current' END AS class
    FROM lines
)
SELECT restaurant_id, coalesce(sum(revenue), 0),
    coalesce(sum(revenue) FILTER (class = 'undated'), 0), coalesce(sum(revenue) FILTER (class = 'repeated'), 0),
    coalesce(sum(revenue) FILTER (class = 'superseded'), 0), coalesce(sum(revenue) FILTER (class = 'current'), 0)
FROM classed WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id
