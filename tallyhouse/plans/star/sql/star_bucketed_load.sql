SELECT 'dim_users' AS table_name, 'user_id' AS bucket_key,
       count(*) AS row_count, count(DISTINCT user_id) AS key_count
FROM dim_users
UNION ALL
SELECT 'fact_meal_logs', 'user_id', count(*), count(DISTINCT user_id) FROM fact_meal_logs
UNION ALL
SELECT 'fact_body_metrics', 'user_id', count(*), count(DISTINCT user_id) FROM fact_body_metrics
UNION ALL
SELECT 'fact_workout_sessions', 'session_id', count(*), count(DISTINCT session_id)
FROM fact_workout_sessions
UNION ALL
SELECT 'fact_workout_sets', 'session_id', count(*), count(DISTINCT session_id)
FROM fact_workout_sets
UNION ALL
SELECT 'fact_exercise_feedback', 'session_id', count(*), count(DISTINCT session_id)
FROM fact_exercise_feedback
