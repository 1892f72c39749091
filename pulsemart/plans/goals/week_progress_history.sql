-- with: goal_weeks
WITH fractions AS (
    SELECT *, round(progress / target + sign(progress) * 1e-9, 4) AS shown, least(progress / target, 1) AS capped
    FROM goal_weeks
)
SELECT user_id, week_start,
       max(shown) FILTER (goal_name = 'Cardio') AS cardio_pct,
       max(shown) FILTER (goal_name = 'Sauna') AS sauna_pct,
       max(shown) FILTER (goal_name = 'Flexibility') AS flexibility_pct,
       max(shown) FILTER (goal_name = 'Strength') AS strength_pct,
       round(avg(capped) + sign(avg(capped)) * 1e-9, 4) + 0 AS total_completion_pct
FROM fractions
GROUP BY ALL
