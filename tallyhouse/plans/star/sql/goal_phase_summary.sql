-- In billionths the figures are whole numbers, so their halves are exact.
WITH phases AS (
    SELECT goal_phase, count(*) AS users,
           round(1e9 * count(*) / sum(count(*)) OVER ()) AS share_billionths,
           round(1e9 * avg(start_bodyfat_pct)) AS bodyfat_billionths
    FROM dim_users
    WHERE goal_phase IS NOT NULL
    GROUP BY goal_phase
)
SELECT goal_phase, users,
       round_even(share_billionths / 1e6, 0) / 1e3 AS user_share,
       round_even(bodyfat_billionths / 1e7, 0) / 1e2 AS avg_bodyfat_pct
FROM phases
