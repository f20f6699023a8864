WITH labels AS (
    SELECT exercise_id,
           lower(regexp_replace(muscle_group, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$$', '', 'g')) AS label
    FROM dim_exercises
),
exercises AS (
    SELECT exercise_id,
           CASE WHEN label SIMILAR TO 'hamstrings?' THEN 'hamstrings'
                WHEN regexp_matches(label, 'pec|chest') THEN 'chest'
                WHEN regexp_matches(label, 'lat|back') THEN 'back'
                WHEN regexp_matches(label, 'delt|shoulder') THEN 'shoulders'
                WHEN regexp_matches(label, 'tri') THEN 'triceps'
                WHEN regexp_matches(label, 'bi') THEN 'biceps'
                WHEN regexp_matches(label, 'quad') THEN 'quads'
                WHEN regexp_matches(label, 'ham') THEN 'hamstrings'
                WHEN regexp_matches(label, 'glute') THEN 'glutes'
                WHEN regexp_matches(label, 'calf|calves') THEN 'calves' END AS muscle
    FROM labels
),
types AS (
    SELECT session_type,
           ARRAY(SELECT exercise_id FROM exercises
                 WHERE muscles IS NULL OR list_contains(string_split(muscles, ','), muscle))
               AS allowed
    FROM (SELECT DISTINCT session_type FROM fact_workout_sessions)
    LEFT JOIN $session_muscles USING (session_type)
)
SELECT session_type,
       unnest(if(len(allowed) < 6, ARRAY(SELECT exercise_id FROM exercises), allowed))
           AS exercise_id,
       len(allowed) < 6 AS used_fallback
FROM types
