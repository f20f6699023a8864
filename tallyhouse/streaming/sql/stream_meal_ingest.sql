SELECT DISTINCT meal_log_id, meals.user_id, meal_date,
       CASE WHEN meal_date IS NULL THEN 'no_date'
            WHEN dim_users.user_id IS NULL THEN 'unknown_user'
            WHEN food_name IS NULL THEN 'unknown_food'
            WHEN grams > 0 THEN 'accepted'
            ELSE 'bad_grams' END AS status,
       if(status = 'accepted', calories, NULL) AS calories
FROM $meals_with_nutrients AS meals
LEFT JOIN dim_users ON dim_users.user_id = meals.user_id
