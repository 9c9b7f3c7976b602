SELECT * FROM e WHERE restaurant_type = 'Cafe' AND meal_type = 'Lunch' AND has_promotion = 1
