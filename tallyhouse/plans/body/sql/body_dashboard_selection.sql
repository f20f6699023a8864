WITH daily_values AS (
    SELECT user_id, metric_date,
           unnest(['weight_kg', 'waist_cm', 'bodyfat_est_pct']) AS measure,
           unnest([avg_weight_kg, avg_waist_cm, avg_bodyfat_pct]) AS height
    FROM $body_daily_series SEMI JOIN $body_cross_filter USING (user_id, metric_date)
),
points AS (
    SELECT *, min(metric_date) FILTER (height IS NOT NULL) OVER (PARTITION BY user_id, measure)
               AS first_date
    FROM daily_values
),
lines AS (
    SELECT user_id, measure, count(height) AS points, first_date,
           if(count(height) > 1, regr_slope(height, metric_date - first_date), NULL) AS slope_per_day,
           if(count(height) > 1, regr_intercept(height, metric_date - first_date), NULL) AS intercept
    FROM points
    GROUP BY user_id, measure, first_date
),
cards AS (
    SELECT user_id, unnest(['weight_kg', 'waist_cm', 'bodyfat_est_pct']) AS measure,
           unnest([start_weight, start_waist, start_bodyfat]) AS start_value,
           unnest([latest_weight, latest_waist, latest_bodyfat]) AS latest_value,
           unnest([delta_weight, delta_waist, delta_bodyfat]) AS delta_value
    FROM $body_progress_dashboard
)
SELECT * FROM cards JOIN lines USING (user_id, measure)
