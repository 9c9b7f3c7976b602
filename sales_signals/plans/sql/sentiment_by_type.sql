WITH t AS (
    SELECT restaurant_type, avg(sentiment) AS sentiment, CAST(coalesce(sum(sales), 0) AS DECIMAL(38, 2)) AS sales
    FROM e WHERE restaurant_type IS NOT NULL GROUP BY restaurant_type
)
SELECT *, CAST(row_number() OVER (ORDER BY sentiment DESC NULLS LAST, restaurant_type) AS INTEGER) AS rank FROM t
