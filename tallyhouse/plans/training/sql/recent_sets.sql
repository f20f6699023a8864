-- The set-level view in the 90 days up to each user's own latest session.
SELECT *
FROM (SELECT *, max(session_date) OVER (PARTITION BY user_id) AS latest_date FROM $training_extract)
WHERE session_date >= latest_date - 90
