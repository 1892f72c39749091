-- Unrounded figures per account, metric and period that has a row.
-- with: metric_values
SELECT user_id, metric, stat_date >= DATE '2025-05-10' AS is_current,
       avg(metric_value) AS mean, min(metric_value) AS low, max(metric_value) AS high, count(metric_value) AS n,
       avg(metric_value) FILTER (stat_date >= DATE '2025-06-14') AS recent_mean,
       max((stat_date, metric_value)::STRUCT(day DATE, reading DOUBLE)) FILTER (metric_value IS NOT NULL) AS newest
FROM metric_values
WHERE stat_date >= DATE '2025-03-29'
GROUP BY ALL
