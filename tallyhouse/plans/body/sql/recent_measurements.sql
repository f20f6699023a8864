-- Known users' measurements in the 180 days up to their own latest one.
SELECT *
FROM (SELECT *, max(metric_date) OVER (PARTITION BY user_id) AS latest_date FROM fact_body_metrics)
JOIN dim_users USING (user_id)
WHERE metric_date >= latest_date - 180
