SELECT restaurant_type,
    CASE WHEN count(*) FILTER (WHERE isodow(date) = 1) > 0 THEN CAST(coalesce(sum(sales) FILTER (WHERE isodow(date) = 1), 0) AS DECIMAL(38, 2)) END AS monday,
    CASE WHEN count(*) FILTER (WHERE isodow(date) = 2) > 0 THEN CAST(coalesce(sum(sales) FILTER (WHERE isodow(date) = 2), 0) AS DECIMAL(38, 2)) END AS tuesday,
    CASE WHEN count(*) FILTER (WHERE isodow(date) = 3) > 0 THEN CAST(coalesce(sum(sales) FILTER (WHERE isodow(date) = 3), 0) AS DECIMAL(38, 2)) END AS wednesday,
    CASE WHEN count(*) FILTER (WHERE isodow(date) = 4) > 0 THEN CAST(coalesce(sum(sales) FILTER (WHERE isodow(date) = 4), 0) AS DECIMAL(38, 2)) END AS thursday,
    CASE WHEN count(*) FILTER (WHERE isodow(date) = 5) > 0 THEN CAST(coalesce(sum(sales) FILTER (WHERE isodow(date) = 5), 0) AS DECIMAL(38, 2)) END AS friday,
    CASE WHEN count(*) FILTER (WHERE isodow(date) = 6) > 0 THEN CAST(coalesce(sum(sales) FILTER (WHERE isodow(date) = 6), 0) AS DECIMAL(38, 2)) END AS saturday,
    CASE WHEN count(*) FILTER (WHERE isodow(date) = 7) > 0 THEN CAST(coalesce(sum(sales) FILTER (WHERE isodow(date) = 7), 0) AS DECIMAL(38, 2)) END AS sunday
FROM e WHERE restaurant_type IS NOT NULL GROUP BY restaurant_type
