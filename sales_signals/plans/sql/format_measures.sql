WITH t AS (
    SELECT restaurant_type, CAST(coalesce(sum(sales), 0) AS DECIMAL(38, 2)) AS sales,
           CAST(coalesce(sum(quantity_sold), 0) AS BIGINT) AS quantity
    FROM e WHERE restaurant_type IS NOT NULL GROUP BY restaurant_type
)
SELECT restaurant_type, '$' || format('{:,.2f}', sales) AS sales_text, quantity,
       CAST(row_number() OVER (ORDER BY sales DESC, restaurant_type) AS INTEGER) AS rank
FROM t
