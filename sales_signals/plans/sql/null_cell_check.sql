WITH c AS (
    SELECT count(*) FILTER (WHERE ticket_id IS NULL) + count(*) FILTER (WHERE line_no IS NULL)
         + count(*) FILTER (WHERE date IS NULL) + count(*) FILTER (WHERE restaurant_id IS NULL)
         + count(*) FILTER (WHERE restaurant_type IS NULL) + count(*) FILTER (WHERE menu_item_name IS NULL)
         + count(*) FILTER (WHERE meal_type IS NULL) + count(*) FILTER (WHERE weather_condition IS NULL)
         + count(*) FILTER (WHERE has_promotion IS NULL) + count(*) FILTER (WHERE actual_selling_price IS NULL)
         + count(*) FILTER (WHERE quantity_sold IS NULL) + count(*) FILTER (WHERE loaded_at IS NULL)
         + count(*) FILTER (WHERE sales IS NULL) + count(*) FILTER (WHERE sentiment IS NULL OR isnan(sentiment))
         + count(*) FILTER (WHERE num_posts IS NULL) AS null_cells
    FROM e
)
SELECT CAST(null_cells AS BIGINT) AS null_cells, null_cells = 0 AS ok FROM c
