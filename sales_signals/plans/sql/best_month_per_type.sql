WITH m AS (
SELECT restaurant_type,
    coalesce(avg(quantity_sold) FILTER (WHERE month(date) = 1), 0.0) AS jan,
    coalesce(avg(quantity_sold) FILTER (WHERE month(date) = 2), 0.0) AS feb,
    coalesce(avg(quantity_sold) FILTER (WHERE month(date) = 3), 0.0) AS mar,
    coalesce(avg(quantity_sold) FILTER (WHERE month(date) = 4), 0.0) AS apr,
    coalesce(avg(quantity_sold) FILTER (WHERE month(date) = 5), 0.0) AS may,
    coalesce(avg(quantity_sold) FILTER (WHERE month(date) = 6), 0.0) AS jun,
    coalesce(avg(quantity_sold) FILTER (WHERE month(date) = 7), 0.0) AS jul,
    coalesce(avg(quantity_sold) FILTER (WHERE month(date) = 8), 0.0) AS aug,
    coalesce(avg(quantity_sold) FILTER (WHERE month(date) = 9), 0.0) AS sep,
    coalesce(avg(quantity_sold) FILTER (WHERE month(date) = 10), 0.0) AS oct,
    coalesce(avg(quantity_sold) FILTER (WHERE month(date) = 11), 0.0) AS nov,
    coalesce(avg(quantity_sold) FILTER (WHERE month(date) = 12), 0.0) AS dec
FROM e WHERE restaurant_type IS NOT NULL GROUP BY restaurant_type
),
l AS (
    SELECT restaurant_type, v.month_abbr, v.i, v.mean FROM m, LATERAL (VALUES
        ('Jan', 0, jan),
        ('Feb', 1, feb),
        ('Mar', 2, mar),
        ('Apr', 3, apr),
        ('May', 4, may),
        ('Jun', 5, jun),
        ('Jul', 6, jul),
        ('Aug', 7, aug),
        ('Sep', 8, sep),
        ('Oct', 9, oct),
        ('Nov', 10, nov),
        ('Dec', 11, dec)
    ) AS v(month_abbr, i, mean)
)
SELECT restaurant_type, month_abbr, mean FROM l
QUALIFY row_number() OVER (PARTITION BY restaurant_type ORDER BY mean DESC, i) = 1
