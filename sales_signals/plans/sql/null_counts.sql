WITH u AS (
    UNPIVOT (
        SELECT
            count(*) FILTER (WHERE ticket_id IS NULL) AS ticket_id,
            count(*) FILTER (WHERE line_no IS NULL) AS line_no,
            count(*) FILTER (WHERE date IS NULL) AS date,
            count(*) FILTER (WHERE restaurant_id IS NULL) AS restaurant_id,
            count(*) FILTER (WHERE restaurant_type IS NULL) AS restaurant_type,
            count(*) FILTER (WHERE menu_item_name IS NULL) AS menu_item_name,
            count(*) FILTER (WHERE meal_type IS NULL) AS meal_type,
            count(*) FILTER (WHERE weather_condition IS NULL) AS weather_condition,
            count(*) FILTER (WHERE has_promotion IS NULL) AS has_promotion,
            count(*) FILTER (WHERE actual_selling_price IS NULL) AS actual_selling_price,
            count(*) FILTER (WHERE quantity_sold IS NULL) AS quantity_sold,
            count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at,
            count(*) FILTER (WHERE sales IS NULL) AS sales,
            count(*) FILTER (WHERE sentiment IS NULL OR isnan(sentiment)) AS sentiment,
            count(*) FILTER (WHERE num_posts IS NULL) AS num_posts
        FROM e
    ) ON COLUMNS(*) INTO NAME column_name VALUE nulls
)
SELECT column_name, CAST(nulls AS BIGINT) AS nulls FROM u WHERE nulls > 0
