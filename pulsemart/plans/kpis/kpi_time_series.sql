-- with: metric_values
WITH moving AS (
    SELECT *, avg(metric_value) OVER week AS short_mean, count(*) OVER week AS count_7d,
           avg(metric_value) OVER six_weeks AS long_mean, count(*) OVER six_weeks AS count_6w
    FROM (SELECT DISTINCT * FROM metric_values WHERE metric_value IS NOT NULL)
    WINDOW week AS (PARTITION BY user_id, metric ORDER BY stat_date RANGE INTERVAL 6 DAY PRECEDING),
           six_weeks AS (PARTITION BY user_id, metric ORDER BY stat_date RANGE INTERVAL 41 DAY PRECEDING)
)
SELECT user_id, metric, stat_date, metric_value,
       round(short_mean + sign(short_mean) * 1e-9, 2) + 0 AS avg_7d, count_7d,
       round(long_mean + sign(long_mean) * 1e-9, 2) + 0 AS avg_6w, count_6w
FROM moving
