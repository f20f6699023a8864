WITH dated AS (
    SELECT session_id, user_id, session_date,
           max(metric_date) FILTER (metric_date < session_date) AS previous_date,
           min(metric_date) FILTER (metric_date >= session_date) AS next_date
    FROM fact_workout_sessions LEFT JOIN fact_body_metrics USING (user_id)
    GROUP BY ALL
)
SELECT session_id, user_id, session_date,
       previous_date,
       max(weight_kg) FILTER (metric_date = previous_date) AS previous_weight,
       max(waist_cm) FILTER (metric_date = previous_date) AS previous_waist,
       max(bodyfat_est_pct) FILTER (metric_date = previous_date) AS previous_bodyfat,
       next_date,
       min(weight_kg) FILTER (metric_date = next_date) AS next_weight,
       min(waist_cm) FILTER (metric_date = next_date) AS next_waist,
       min(bodyfat_est_pct) FILTER (metric_date = next_date) AS next_bodyfat
FROM dated LEFT JOIN fact_body_metrics USING (user_id)
GROUP BY ALL
