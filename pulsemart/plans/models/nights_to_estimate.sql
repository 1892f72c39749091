-- The days of the current KPI period, which all get an estimated sleep score.
SELECT DISTINCT user_id, stat_date, sleep_score, sleep_score IS NULL AS is_imputed
FROM daily_stats
WHERE stat_date >= DATE '2025-05-10'
