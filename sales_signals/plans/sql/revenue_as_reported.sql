WITH dated AS (SELECT * FROM lines WHERE date IS NOT NULL),
closes AS (
    SELECT unnest(generate_series(date_trunc('month', min(loaded_at)), date_trunc('month', max(loaded_at)), INTERVAL 1 MONTH))::DATE AS close
    FROM dated
),
books AS (
    SELECT close, date_trunc('month', date)::DATE AS month, actual_selling_price * quantity_sold AS revenue
    FROM closes JOIN dated ON date_trunc('month', loaded_at) <= close
    QUALIFY row_number() OVER (PARTITION BY close, ticket_id, line_no ORDER BY loaded_at DESC) = 1
),
held AS (SELECT month, close, count(*) AS lines, coalesce(sum(revenue), 0) AS revenue FROM books GROUP BY ALL),
opened AS (SELECT month, min(close) AS start FROM held GROUP BY month),
filled AS (
    SELECT o.month, c.close, coalesce(h.lines, 0) AS lines, CAST(coalesce(h.revenue, 0) AS DECIMAL(38, 2)) AS revenue
    FROM opened o JOIN closes c ON c.close >= o.start LEFT JOIN held h ON h.month = o.month AND h.close = c.close
)
SELECT month, close, lines, revenue, revenue - coalesce(lag(revenue) OVER (PARTITION BY month ORDER BY close), 0)
FROM filled
