WITH days AS (
    SELECT user_id, exercise_id, session_date, max(load_kg) AS top_load
    FROM fact_workout_sets JOIN fact_workout_sessions USING (session_id)
    WHERE exercise_id IS NOT NULL AND reps > 0 AND load_kg > 0 AND session_date IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, top_load > (
               SELECT max(top_load) FROM days AS earlier
               WHERE earlier.user_id = days.user_id AND earlier.exercise_id = days.exercise_id
                 AND earlier.session_date < days.session_date) AS is_record
    FROM days
)
SELECT user_id, exercise_id, count(*) AS training_days,
       first(top_load ORDER BY session_date) AS first_load_kg,
       last(top_load ORDER BY session_date) AS latest_load_kg,
       max(top_load) AS best_load_kg,
       first(session_date ORDER BY top_load DESC, session_date) AS best_date,
       count(*) FILTER (is_record) AS records,
       if(count(*) > 1, regr_slope(top_load, session_date - DATE '2025-01-01'), NULL)
           AS slope_per_day
FROM compared
GROUP BY user_id, exercise_id
