SELECT user_id, latest_date, latest_weight, latest_waist, latest_bodyfat
FROM $body_progress_dashboard
