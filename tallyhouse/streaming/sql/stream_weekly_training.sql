SELECT user_id, week_start, count(DISTINCT session_id) AS sessions, count(set_id) AS total_sets,
       sum(set_volume) AS volume
FROM $training_extract
WHERE week_start IS NOT NULL
GROUP BY user_id, week_start
