WITH readings AS (
    SELECT DISTINCT user_id, stat_date, threshold_heart_rate AS reading, stat_date >= DATE '2025-05-23' AS is_listed
    FROM daily_stats
    WHERE threshold_heart_rate IS NOT NULL AND stat_date <= DATE '2025-06-20'
)
SELECT user_id, max(stat_date) AS latest_on, arg_max(reading, stat_date) AS latest_value,
       coalesce(list(stat_date ORDER BY stat_date) FILTER (is_listed), []) AS history_dates,
       coalesce(list(reading ORDER BY stat_date) FILTER (is_listed), []) AS history_values,
       history_values[-1] - history_values[1] AS change_in_range
FROM readings
GROUP BY user_id
