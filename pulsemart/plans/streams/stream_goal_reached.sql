-- with: goal_contributions
WITH running AS (
    SELECT *, sum(amount) OVER (PARTITION BY user_id, week_start, goal_name ORDER BY synced_at, activity_id)
                  AS progress_then
    FROM (SELECT DISTINCT * FROM goal_contributions)
)
SELECT DISTINCT ON (user_id, week_start, goal_name)
       user_id, week_start, goal_name, activity_id, synced_at AS reached_at, progress_then
FROM running
WHERE progress_then >= target - 1e-9
ORDER BY synced_at, activity_id
