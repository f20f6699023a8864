WITH sheets AS (
    SELECT user_id, 'nutrition_dashboard' AS sheet,
           ['avg_calories', 'avg_protein_g', 'protein_adherence', 'avg_calorie_balance'] AS figures,
           [avg_calories, avg_protein_g, protein_adherence, avg_calorie_balance + 2250 - 2450]
               AS amounts
    FROM $nutrition_dashboard
    UNION ALL
    SELECT user_id, 'macro_scorecard', ['calorie_gap', 'protein_gap', 'carbs_gap', 'fat_gap'],
           [avg_calories - 2450, avg_protein_g - 170, avg_carbs_g - 280, avg_fat_g - 70]
    FROM $macro_scorecard
    UNION ALL
    SELECT user_id, 'macro_split', ['protein_share', 'carbs_share', 'fat_share'],
           [protein_share, carbs_share, fat_share]
    FROM $macro_split
    UNION ALL
    SELECT user_id, 'body_progress_dashboard',
           ['latest_weight', 'latest_waist', 'latest_bodyfat',
            'delta_weight', 'delta_waist', 'delta_bodyfat'],
           [latest_weight, latest_waist, latest_bodyfat, delta_weight, delta_waist, delta_bodyfat]
    FROM $body_progress_dashboard
    UNION ALL
    SELECT user_id, 'training_dashboard', ['sessions', 'training_weeks', 'total_sets', 'avg_sets'],
           [sessions, training_weeks, total_sets, avg_sets]
    FROM $training_dashboard
)
SELECT user_id, sheet, unnest(figures) AS figure, unnest(amounts) AS value
FROM sheets JOIN dim_users USING (user_id)
WHERE user_name = 'front_desk_guest'
