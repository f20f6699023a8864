SELECT user_id, meal_date, meal_rows, calories, protein_g, carbs_g, fat_g FROM $intake_by_day
