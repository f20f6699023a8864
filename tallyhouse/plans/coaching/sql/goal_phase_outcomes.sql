SELECT goal_phase, count(*) AS users, avg(avg_calories) AS avg_calories,
       avg(protein_adherence) AS avg_protein_adherence, avg(delta_weight) AS avg_delta_weight,
       avg(sessions) AS avg_sessions
FROM dim_users
LEFT JOIN $nutrition_dashboard USING (user_id)
LEFT JOIN $body_progress_dashboard USING (user_id)
LEFT JOIN $training_dashboard USING (user_id)
GROUP BY goal_phase
