SELECT user_id, window_days, count(*) AS logged_days,
       avg(calories) AS avg_calories, avg(protein_g) AS avg_protein_g,
       avg(calories / nullif(calorie_target, 0)) AS calorie_adherence,
       avg(protein_g / nullif(protein_target_g, 0)) AS protein_adherence
FROM $intake_by_day
LEFT JOIN $nutrition_targets USING (user_id)
JOIN (VALUES (30), (60), (90), (180)) AS windows (window_days) ON days_ago <= window_days
GROUP BY user_id, window_days
