WITH accepted AS (
    SELECT DISTINCT *
    FROM fact_meal_logs JOIN dim_users USING (user_id) JOIN dim_foods USING (food_id)
    WHERE meal_date IS NOT NULL AND grams > 0
),
days AS (
    SELECT user_id, meal_date, start_weight_kg,
           sum(count(*)) OVER (PARTITION BY user_id)::BIGINT AS accepted_rows,
           max(meal_date) OVER (PARTITION BY user_id) AS latest_date,
           sum(grams * calories_per_100g / 100) AS calories,
           sum(grams * protein_g_per_100g / 100) AS protein_g,
           sum(grams) * avg(calories_per_100g) / 100 AS pooled_calories
    FROM accepted
    GROUP BY user_id, meal_date, start_weight_kg
)
SELECT user_id, accepted_rows, latest_date, count(*) AS logged_days,
       avg(calories) AS avg_calories, avg(protein_g) AS avg_protein_g,
       avg(protein_g / nullif(2.2 * start_weight_kg, 0)) AS protein_adherence,
       avg(pooled_calories - 2250) AS avg_calorie_balance
FROM days
WHERE latest_date - meal_date <= 30
GROUP BY user_id, accepted_rows, latest_date
