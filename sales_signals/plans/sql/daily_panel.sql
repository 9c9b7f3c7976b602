SELECT date,
       CAST(coalesce(sum(quantity_sold), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(sales), 0) AS DECIMAL(38, 2)) AS revenue,
       avg(sentiment) AS sentiment
FROM e GROUP BY date
