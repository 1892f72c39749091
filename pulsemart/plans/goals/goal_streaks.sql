-- with: account_goals, goal_weeks
WITH met AS (
    SELECT *, week_start - lag(week_start) OVER (PARTITION BY user_id, goal_name ORDER BY week_start) AS days_since
    FROM goal_weeks
    WHERE week_start < DATE '2025-06-16' AND progress >= target - 1e-9
), started AS (
    SELECT *, max(if(days_since = 7, NULL, week_start)) OVER (PARTITION BY user_id, goal_name ORDER BY week_start)
                  AS first_week,
           (week_start - first_week) // 7 + 1 AS weeks_so_far
    FROM met
)
SELECT user_id, goal_name, count(week_start)::INT AS weeks_met, coalesce(max(weeks_so_far), 0)::INT AS longest_streak,
       first(first_week ORDER BY weeks_so_far DESC, first_week DESC) AS longest_start,
       coalesce(max(weeks_so_far) FILTER (week_start = DATE '2025-06-09'), 0)::INT AS current_streak
FROM account_goals LEFT JOIN started USING (user_id, goal_name)
GROUP BY ALL
