-- with: account_goals, account_zones, goal_contributions
WITH clocks AS (
    SELECT *, timezone(coalesce(zone_name, 'UTC'), TIMESTAMPTZ '2025-06-20 22:00:00+00') AS local_now,
           epoch(local_now - TIMESTAMP '2025-06-16') / (7 * 24 * 3600) AS elapsed_share
    FROM account_goals JOIN account_zones USING (user_id)
)
SELECT g.user_id, g.goal_name, coalesce(sum(amount), 0) AS progress, elapsed_share,
       g.target * elapsed_share AS expected, progress / elapsed_share AS projected,
       progress >= expected - 1e-9 AS on_pace
FROM clocks g
LEFT JOIN goal_contributions c
    ON c.user_id = g.user_id AND c.goal_name = g.goal_name AND start_time BETWEEN TIMESTAMP '2025-06-16' AND local_now
GROUP BY g.user_id, g.goal_name, g.target, elapsed_share
