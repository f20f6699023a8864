-- Each logged day's calories beyond daily use, in kilograms.
SELECT *, (calories - tdee_kcal) / 7700 AS surplus_kg
FROM $intake_by_day JOIN dim_users USING (user_id)
WHERE surplus_kg IS NOT NULL
