WITH days AS (
    SELECT user_id, unnest(range(180))::INT AS day_index,
           CASE preferred_split
               WHEN 'PPL' THEN ['Push', 'Pull', 'Legs']
               WHEN 'UL' THEN ['Upper', 'Lower']
               WHEN 'BRO' THEN ['Chest', 'Back', 'Shoulders', 'Arms', 'Legs'] END AS rotation
    FROM dim_users
)
SELECT user_id, DATE '2025-01-01' + day_index AS plan_date, session_type, muscles
FROM days JOIN $session_muscles ON session_type = rotation[day_index % len(rotation) + 1]
