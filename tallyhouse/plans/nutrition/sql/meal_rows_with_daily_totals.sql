SELECT meal_log_id, user_id, meal_date, latest_date, latest_date - 30 AS window_start,
       (days_ago <= 30) IS TRUE AS in_window, calories,
       sum(calories) FILTER (meal_date IS NOT NULL) OVER (PARTITION BY user_id, meal_date)
           AS daily_calories
FROM $meals_with_nutrients
