-- with: account_goals, goal_weeks
WITH grid AS (
    SELECT monday::DATE AS week_start, unnest(['Cardio', 'Sauna', 'Flexibility', 'Strength']) AS goal_name
    FROM generate_series(DATE '2024-04-01', DATE '2025-06-16', INTERVAL 7 DAY) weeks(monday)
)
SELECT grid.week_start, grid.goal_name, count(g.user_id) AS eligible_accounts,
       count(*) FILTER (progress > 0) AS started_accounts,
       count(*) FILTER (progress >= g.target - 1e-9) AS met_accounts,
       met_accounts / nullif(eligible_accounts, 0) AS met_share,
       avg(least(coalesce(progress, 0) / g.target, 1)) FILTER (g.user_id IS NOT NULL) AS avg_completion
FROM grid
LEFT JOIN account_goals g ON g.goal_name = grid.goal_name AND joined_on <= grid.week_start + 6
LEFT JOIN goal_weeks w ON w.user_id = g.user_id AND w.goal_name = g.goal_name AND w.week_start = grid.week_start
GROUP BY grid.week_start, grid.goal_name
