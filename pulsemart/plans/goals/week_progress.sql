-- with: account_goals, goal_weeks
SELECT user_id, goal_name, coalesce(sum(w.progress), 0) AS progress, g.target, max(w.last_recorded) AS last_recorded,
       round(coalesce(sum(w.progress) / g.target + sign(sum(w.progress)) * 1e-9, 0), 4) AS percentage
FROM account_goals g
LEFT JOIN (FROM goal_weeks WHERE week_start >= DATE '2025-06-16') w USING (user_id, goal_name)
GROUP BY user_id, goal_name, g.target
