WITH budgets AS (
    SELECT user_id,
           tdee_kcal::BIGINT * CASE goal_phase
               WHEN 'intense_cut' THEN 75 WHEN 'cut' THEN 85 WHEN 'maintain' THEN 100
               WHEN 'bulk' THEN 110 WHEN 'intense_bulk' THEN 120 END // 100 AS budget_kcal
    FROM dim_users
),
allocated AS (
    SELECT meal_log_id, user_id, meal_date, budget_kcal,
           budget_kcal * grams / sum(grams) OVER (PARTITION BY user_id, meal_date)
               AS allocated_kcal,
           if(calories_per_100g > 0, calories_per_100g, (
               SELECT if(median(calories_per_100g) > 0, median(calories_per_100g), 200)
               FROM dim_foods
           )) AS density
    FROM fact_meal_logs JOIN budgets USING (user_id) LEFT JOIN dim_foods USING (food_id)
    WHERE meal_date IS NOT NULL AND grams > 0 AND budget_kcal IS NOT NULL
)
SELECT *, least(greatest(100 * allocated_kcal / density, 20), 800) AS planned_grams FROM allocated
