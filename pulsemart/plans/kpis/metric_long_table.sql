-- with: metric_values
SELECT DISTINCT user_id, stat_date, metric, metric_value,
       CASE WHEN stat_date >= DATE '2025-05-10' THEN 'Current'
            WHEN stat_date >= DATE '2025-03-29' THEN 'Previous' END AS period_name
FROM metric_values
