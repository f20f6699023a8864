WITH RECURSIVE days AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY meal_date) AS day_no,
           EXISTS (
               SELECT 1 FROM fact_workout_sessions AS workout
               WHERE workout.user_id = balance.user_id AND session_date = meal_date
           )::INT * 0.01 * 0.82 * (1 + 0.05 * coalesce(training_age_yrs, 0))
               * if(goal_phase IN ('cut', 'intense_cut'), 0.5, 1) AS muscle_kg
    FROM $energy_balance AS balance
),
walk (user_id, day_no, meal_date, intake_kcal, weight_kg, bodyfat_pct) AS (
    SELECT user_id, 0::BIGINT, NULL::DATE, NULL::DOUBLE, start_weight_kg, start_bodyfat_pct
    FROM dim_users
    UNION ALL
    SELECT days.user_id, days.day_no, days.meal_date, calories,
           if(weight_kg IS NULL, NULL,
              least(greatest(weight_kg + surplus_kg + muscle_kg, 40), 220)),
           if(bodyfat_pct IS NULL, NULL,
              least(greatest(bodyfat_pct + least(greatest(surplus_kg / 4, -0.3), 0.3), 6), 45))
    FROM walk JOIN days ON days.user_id = walk.user_id AND days.day_no = walk.day_no + 1
)
SELECT * EXCLUDE (day_no) FROM walk WHERE day_no > 0
