-- The progress of each goal in every week in which an account has an activity.
-- with: goal_contributions
SELECT user_id, week_start, goal_name, target, sum(amount) AS progress,
       max(start_time) FILTER (is_remembered) AS last_recorded
FROM goal_contributions
GROUP BY ALL
