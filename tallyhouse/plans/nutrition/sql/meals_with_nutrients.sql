-- Every meal row with its food, its nutrients and how long before the user's latest meal it lies.
SELECT *,
       grams * calories_per_100g / 100 AS calories,
       grams * protein_g_per_100g / 100 AS protein_g,
       grams * carbs_g_per_100g / 100 AS carbs_g,
       grams * fat_g_per_100g / 100 AS fat_g,
       grams * fiber_g_per_100g / 100 AS fiber_g,
       max(meal_date) OVER (PARTITION BY user_id) AS latest_date,
       latest_date - meal_date AS days_ago
FROM fact_meal_logs LEFT JOIN dim_foods USING (food_id)
