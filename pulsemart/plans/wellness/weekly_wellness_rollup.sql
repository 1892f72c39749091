SELECT user_id, date_trunc('week', stat_date)::DATE AS week_start, count(*) AS day_count,
       count(d.total_steps) AS step_days, sum(d.total_steps)::BIGINT AS total_steps, avg(d.total_steps) AS avg_steps,
       sum(d.total_distance_m)::BIGINT AS total_distance_m,
       avg(average_stress) FILTER (average_stress >= 0) AS avg_stress,
       avg(endurance_score) AS avg_endurance, max(endurance_score) AS max_endurance
FROM (SELECT DISTINCT * FROM daily_stats) d
WHERE stat_date BETWEEN DATE '2024-06-24' AND DATE '2025-06-20'
GROUP BY ALL
