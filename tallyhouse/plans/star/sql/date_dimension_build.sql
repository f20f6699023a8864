WITH fact_dates (fact_date) AS (
    SELECT meal_date FROM fact_meal_logs
    UNION SELECT session_date FROM fact_workout_sessions
    UNION SELECT metric_date FROM fact_body_metrics
),
days AS (
    SELECT unnest(generate_series(min(fact_date), max(fact_date), INTERVAL 1 DAY))::DATE AS date_id
    FROM fact_dates
)
SELECT date_id, year(date_id)::INT AS year, month(date_id)::INT AS month, day(date_id)::INT AS day,
       week(date_id)::INT AS week, dayname(date_id) AS day_name
FROM days
