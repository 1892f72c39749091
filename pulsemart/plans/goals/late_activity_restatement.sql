-- with: goal_contributions
WITH marked AS (
    SELECT *, synced_at > week_start + INTERVAL '6 days 22 hours' AS is_late
    FROM goal_contributions
    WHERE start_time < TIMESTAMP '2025-06-16'
)
SELECT user_id, week_start, goal_name, count(*) FILTER (is_late AND amount > 0) AS late_rows,
       sum(if(is_late, 0, amount)) AS progress_before, sum(amount) AS progress_after,
       progress_before < target - 1e-9 AND progress_after >= target - 1e-9 AS newly_met
FROM marked
GROUP BY user_id, week_start, goal_name, target
HAVING late_rows > 0
