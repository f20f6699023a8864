WITH periods AS (
    SELECT user_id, lag(metric_date) OVER days AS from_date, metric_date AS to_date,
           avg(weight_kg) - lag(avg(weight_kg)) OVER days AS measured_change_kg
    FROM fact_body_metrics SEMI JOIN dim_users USING (user_id)
    WHERE metric_date IS NOT NULL AND weight_kg IS NOT NULL
    GROUP BY user_id, metric_date
    WINDOW days AS (PARTITION BY user_id ORDER BY metric_date)
),
logged AS (
    SELECT user_id, meal_date, (calories - tdee_kcal) / 7700 AS surplus_kg
    FROM $intake_by_day JOIN dim_users USING (user_id)
    WHERE calories IS NOT NULL
)
SELECT periods.user_id, from_date, to_date,
       count(meal_date) AS logged_days, to_date - from_date - count(meal_date) AS unlogged_days,
       measured_change_kg, sum(surplus_kg) AS explained_change_kg,
       measured_change_kg - sum(surplus_kg) AS unexplained_kg
FROM periods
LEFT JOIN logged
    ON logged.user_id = periods.user_id AND meal_date > from_date AND meal_date <= to_date
WHERE from_date IS NOT NULL
GROUP BY periods.user_id, from_date, to_date, measured_change_kg
