WITH days AS (
    SELECT DISTINCT user_id, stat_date, coalesce(total_steps, 0) AS steps, coalesce(total_kilocalories, 0) AS calories,
           coalesce(total_distance_m, 0) AS meters, coalesce(step_goal, 10000) AS goal
    FROM daily_stats
    WHERE stat_date BETWEEN DATE '2025-06-14' AND DATE '2025-06-20'
)
SELECT user_id, stat_date, row_number() OVER (PARTITION BY user_id ORDER BY stat_date DESC)::INT AS day_no,
       steps, format('{:,}', steps) AS steps_text, calories, round(meters / 1000 + 1e-9, 2) AS distance_km,
       goal AS step_goal,
       if(goal = 0, 0, round(steps / goal * 100 + sign(steps / goal) * 1e-9))::BIGINT AS step_goal_pct,
       CASE WHEN steps < 5000 THEN 'low' WHEN steps > 15000 THEN 'high' ELSE 'mid' END AS band
FROM days
