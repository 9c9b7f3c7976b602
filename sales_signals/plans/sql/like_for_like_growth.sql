WITH outlet AS (
    SELECT date_trunc('month', date)::DATE AS month, restaurant_type AS type, restaurant_id AS id, coalesce(sum(sales), 0) AS sales
    FROM e WHERE restaurant_type IS NOT NULL AND restaurant_id IS NOT NULL GROUP BY ALL
),
months AS (
    SELECT a.month, a.type, (a.month - INTERVAL 1 YEAR)::DATE AS before
    FROM (SELECT DISTINCT month, type FROM outlet) a JOIN (SELECT DISTINCT month, type FROM outlet) b
    ON a.type = b.type AND b.month = a.month - INTERVAL 1 YEAR
),
figures AS (
    SELECT m.month, m.type,
        count(*) FILTER (n.id IS NOT NULL AND b.id IS NOT NULL) AS outlets,
        coalesce(sum(n.sales) FILTER (b.id IS NOT NULL), 0) AS sales,
        coalesce(sum(b.sales) FILTER (n.id IS NOT NULL), 0) AS sales_before,
        coalesce(sum(n.sales) FILTER (b.id IS NULL), 0) AS opened,
        coalesce(sum(b.sales) FILTER (n.id IS NULL), 0) AS closed
    FROM months m
    JOIN (SELECT DISTINCT type, id FROM outlet) o ON o.type = m.type
    LEFT JOIN outlet n ON n.type = m.type AND n.id = o.id AND n.month = m.month
    LEFT JOIN outlet b ON b.type = m.type AND b.id = o.id AND b.month = m.before
    GROUP BY ALL
)
SELECT month, type, outlets, sales, sales_before,
    CASE WHEN sales_before > 0 THEN CAST(sales AS DOUBLE) / CAST(sales_before AS DOUBLE) - 1 END, opened, closed
FROM figures
