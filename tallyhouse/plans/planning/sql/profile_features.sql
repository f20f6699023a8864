WITH inputs AS (
    SELECT *, (goal_phase IN ('cut', 'intense_cut')) IS TRUE AS is_cutting,
           28 * start_weight_kg + if(sex = 'M', 200, 0) AS energy
    FROM dim_users
)
SELECT user_id, printf('user_%03d', user_id) AS user_label,
       CASE WHEN energy < 1600 THEN 1600 WHEN energy > 4300 THEN 4300 ELSE trunc(energy)::INT END
           AS energy_need_kcal,
       start_weight_kg * (10 + training_age_yrs) / 800 AS strength_factor,
       if(is_cutting, 3, 4) AS base_sets,
       base_sets + if(preferred_split = 'BRO', 1, 0) AS big_day_sets,
       if(is_cutting, 8, 6) AS rep_low, rep_low + 6 AS rep_high
FROM inputs
