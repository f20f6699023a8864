WITH inputs AS (
    SELECT user_id, least(greatest(training_age_yrs / 8, 0), 1) AS t,
           start_weight_kg / (nullif(height_cm, 0) / 100) ** 2 AS bmi,
           if(training_age_yrs IS NULL, NULL,
              1 / (1 + exp(0.45 * (18 - start_bodyfat_pct) + 0.25 * (27 - bmi)))) AS c
    FROM dim_users
),
powers AS (
    SELECT user_id, c,
           [exp(2.8 * c + 0.2 * (1 - t)), exp(2 * c), exp(1.2 - 3.2 * abs(c - 0.5)),
            exp(0.85 * (1 - c) * (1 + t)), exp(2.4 * (1 - c) * t)] AS odds
    FROM inputs
)
SELECT user_id, c AS cut_score,
       odds[1] / list_sum(odds) AS p_intense_cut, odds[2] / list_sum(odds) AS p_cut,
       odds[3] / list_sum(odds) AS p_maintain, odds[4] / list_sum(odds) AS p_bulk,
       odds[5] / list_sum(odds) AS p_intense_bulk
FROM powers
