-- with: goal_weeks
SELECT user_id, week_start, goal_name, progress, round(progress / target + sign(progress) * 1e-9, 4) AS percentage,
       last_recorded
FROM goal_weeks
