WITH training AS (
    SELECT user_id, date_trunc('week', start_time)::DATE AS week_start, count(*) AS sessions,
           sum(duration_min) AS minutes, sum(vigorous_intensity_minutes) AS vigorous
    FROM (SELECT DISTINCT * FROM activities WHERE start_time IS NOT NULL)
    GROUP BY ALL
), recovery AS (
    SELECT user_id, date_trunc('week', stat_date)::DATE AS week_start, avg(sleep_score) AS sleep,
           avg(resting_heart_rate) AS pulse, avg(average_stress) FILTER (average_stress >= 0) AS stress
    FROM (SELECT DISTINCT * FROM daily_stats)
    GROUP BY ALL
)
SELECT w.user_id, w.week_start, coalesce(sessions, 0) AS activity_count,
       round(coalesce(minutes, 0) + 1e-9, 2) AS training_minutes, coalesce(vigorous, 0)::BIGINT AS vigorous_minutes,
       round(w.sleep + sign(w.sleep) * 1e-9, 2) AS avg_sleep_score,
       round(w.pulse + sign(w.pulse) * 1e-9, 2) AS avg_resting_heart_rate,
       round(w.stress + 1e-9, 2) AS avg_stress,
       round(w.pulse - earlier.pulse + sign(w.pulse - earlier.pulse) * 1e-9, 2) + 0 AS resting_heart_rate_change
FROM (FROM training FULL JOIN recovery USING (user_id, week_start)) w
LEFT JOIN recovery earlier ON earlier.user_id = w.user_id AND earlier.week_start = w.week_start - 7
