WITH eating AS (
    SELECT user_id, meal_date - dayofweek(meal_date)::INT AS week_start,
           count(*) AS logged_days, avg(calories) AS avg_calories
    FROM $intake_by_day
    GROUP BY ALL
),
training AS (
    SELECT user_id, week_start, count(DISTINCT session_id) AS sessions, sum(set_volume) AS volume
    FROM $training_extract
    GROUP BY ALL
),
weighing AS (
    SELECT user_id, metric_date - dayofweek(metric_date)::INT AS week_start,
           avg(weight) AS avg_weight_kg
    FROM (SELECT user_id, metric_date, avg(weight_kg) AS weight FROM fact_body_metrics GROUP BY ALL)
    GROUP BY ALL
)
SELECT user_id, week_start, coalesce(logged_days, 0) AS logged_days, avg_calories,
       coalesce(sessions, 0) AS sessions, volume, avg_weight_kg
FROM eating
FULL JOIN training USING (user_id, week_start)
FULL JOIN weighing USING (user_id, week_start)
WHERE week_start IS NOT NULL
