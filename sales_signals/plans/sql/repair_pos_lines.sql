WITH t AS (
    SELECT ticket_id, any_value(date) AS date, count(DISTINCT date) AS dates,
        any_value(restaurant_id) AS restaurant, count(DISTINCT restaurant_id) AS restaurants,
        any_value(meal_type) AS meal, count(DISTINCT meal_type) AS meals
    FROM lines GROUP BY ticket_id
),
a AS (
    SELECT l.*, l.date IS NULL AS no_date, l.restaurant_id IS NULL AS no_id, l.meal_type IS NULL AS no_meal,
        coalesce(l.date, CASE WHEN dates = 1 THEN t.date END) AS day,
        coalesce(restaurant_id, CASE WHEN restaurants = 1 THEN restaurant END) AS id,
        coalesce(meal_type, CASE WHEN meals = 1 THEN meal END) AS served
    FROM lines l JOIN t USING (ticket_id)
),
o AS (SELECT id, any_value(restaurant_type) AS type FROM a WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT restaurant_type) = 1),
w AS (
    SELECT id, day, any_value(weather_condition) AS weather FROM a WHERE id IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT weather_condition) = 1
)
SELECT ticket_id, line_no, a.day, a.id, coalesce(restaurant_type, type), menu_item_name, served,
    coalesce(weather_condition, weather), has_promotion, actual_selling_price, quantity_sold, loaded_at,
    list_filter([CASE WHEN no_date AND a.day IS NOT NULL THEN 'date' END, CASE WHEN no_id AND a.id IS NOT NULL THEN 'restaurant_id' END,
        CASE WHEN restaurant_type IS NULL AND type IS NOT NULL THEN 'restaurant_type' END,
        CASE WHEN no_meal AND served IS NOT NULL THEN 'meal_type' END,
        CASE WHEN weather_condition IS NULL AND weather IS NOT NULL THEN 'weather_condition' END], lambda x: x IS NOT NULL)
FROM a LEFT JOIN o ON o.id = a.id LEFT JOIN w ON w.id = a.id AND w.day = a.day
