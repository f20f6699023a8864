WITH with_latest AS (
    SELECT *, max(weight_kg) FILTER (metric_date = latest_date) OVER (PARTITION BY user_id)
               AS latest_weight
    FROM $recent_measurements
)
SELECT user_id, metric_date, avg(weight_kg) AS avg_weight_kg, latest_date, latest_weight
FROM with_latest
WHERE dayname(metric_date) = 'Monday'
  AND EXISTS (
      SELECT 1 FROM dim_users AS chosen
      WHERE chosen.goal_phase = 'cut'
        AND chosen.user_name IS NOT DISTINCT FROM with_latest.user_name
  )
GROUP BY ALL
