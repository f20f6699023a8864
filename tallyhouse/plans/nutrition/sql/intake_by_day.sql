-- Exact and pooled amounts for every user and date.
SELECT user_id, meal_date, latest_date, days_ago, count(*) AS meal_rows,
       sum(calories) AS calories, sum(protein_g) AS protein_g,
       sum(carbs_g) AS carbs_g, sum(fat_g) AS fat_g,
       sum(grams) * avg(calories_per_100g) / 100 AS pooled_calories,
       sum(grams) * avg(protein_g_per_100g) / 100 AS pooled_protein_g,
       sum(grams) * avg(carbs_g_per_100g) / 100 AS pooled_carbs_g,
       sum(grams) * avg(fat_g_per_100g) / 100 AS pooled_fat_g
FROM $meals_with_nutrients
WHERE meal_date IS NOT NULL
GROUP BY ALL
