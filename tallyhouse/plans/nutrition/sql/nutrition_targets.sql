SELECT user_id,
       tdee_kcal::DOUBLE * CASE goal_phase
           WHEN 'intense_cut' THEN 0.75 WHEN 'cut' THEN 0.85 WHEN 'maintain' THEN 1
           WHEN 'bulk' THEN 1.1 WHEN 'intense_bulk' THEN 1.2 END AS calorie_target,
       2.2 * start_weight_kg AS protein_target_g
FROM dim_users
