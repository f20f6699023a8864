WITH sessions AS (
    SELECT * FROM fact_workout_sessions JOIN dim_users USING (user_id) WHERE session_date IS NOT NULL
),
cycles AS (
    SELECT user_id, list(DISTINCT session_type) AS types FROM $rotation_plan GROUP BY user_id
),
attendance AS (
    SELECT user_id, count(DISTINCT session_date) AS training_days,
           7 * training_days / (max(session_date) - min(session_date) + 1)
               / CASE WHEN goal_phase IN ('intense_cut', 'cut') THEN 4
                      WHEN goal_phase IN ('maintain', 'bulk') THEN 5
                      WHEN goal_phase = 'intense_bulk' THEN 6 END AS frequency_adherence,
           count(*) FILTER (list_contains(types, session_type)) / nullif(count(types), 0)
               AS split_share
    FROM sessions LEFT JOIN cycles USING (user_id)
    GROUP BY user_id, goal_phase
),
sets AS (
    SELECT * FROM sessions JOIN fact_workout_sets USING (session_id)
),
exercises AS (
    SELECT user_id, count(pool.exercise_id) / count(*) AS exercise_share
    FROM sets
    LEFT JOIN $session_exercise_pools AS pool
        ON pool.exercise_id = sets.exercise_id
        AND pool.session_type IS NOT DISTINCT FROM sets.session_type
    WHERE sets.exercise_id IN (SELECT exercise_id FROM dim_exercises)
    GROUP BY user_id
),
repetitions AS (
    SELECT user_id, avg((reps BETWEEN rep_low AND rep_high)::INT) AS rep_share
    FROM sets JOIN $profile_features USING (user_id)
    GROUP BY user_id
),
meals AS (
    SELECT user_id, food_id,
           lower(regexp_replace(diet_preference, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$$', '', 'g')) AS diet
    FROM fact_meal_logs JOIN dim_users USING (user_id) JOIN dim_foods USING (food_id)
    WHERE meal_date IS NOT NULL
),
diets AS (
    SELECT user_id, count(pool.food_id) / count(*) AS diet_share
    FROM meals
    LEFT JOIN $diet_food_pools AS pool
        ON pool.food_id = meals.food_id AND pool.diet IS NOT DISTINCT FROM meals.diet
    GROUP BY user_id
)
SELECT user_id, coalesce(training_days, 0) AS training_days, frequency_adherence, split_share,
       exercise_share, rep_share, diet_share
FROM dim_users
LEFT JOIN attendance USING (user_id)
LEFT JOIN exercises USING (user_id)
LEFT JOIN repetitions USING (user_id)
LEFT JOIN diets USING (user_id)
