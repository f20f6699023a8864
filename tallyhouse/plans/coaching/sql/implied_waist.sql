WITH changes AS (
    SELECT user_id, meal_date, height_cm, least(greatest(0.45 * height_cm, 60), 130) AS start_cm,
           sum(if(surplus_kg > 0, least(0.6 * surplus_kg, 0.7), greatest(0.9 * surplus_kg, -0.7)))
               OVER (PARTITION BY user_id ORDER BY meal_date) AS waist_change_cm
    FROM $energy_balance
)
SELECT user_id, meal_date, waist_change_cm,
       if(height_cm IS NULL, NULL, least(greatest(start_cm + waist_change_cm, 55), 160))
           AS waist_cm
FROM changes
