-- with: metric_values
WITH sundays AS (
    SELECT unnest(generate_series(DATE '2024-04-07', DATE '2025-06-15', INTERVAL 7 DAY))::DATE AS as_of
), means AS (
    SELECT user_id, metric, as_of,
           avg(metric_value) FILTER (as_of - stat_date < 42) AS later,
           avg(metric_value) FILTER (as_of - stat_date >= 42) AS earlier,
           count(metric_value) FILTER (as_of - stat_date < 42) AS current_count,
           count(metric_value) FILTER (as_of - stat_date >= 42) AS previous_count,
           if(abs(earlier) > 1e-9, (later - earlier) / earlier * 100, NULL) AS change
    FROM metric_values JOIN sundays ON stat_date BETWEEN as_of - 83 AND as_of
    GROUP BY user_id, metric, as_of
)
SELECT user_id, metric, as_of,
       round(later + sign(later) * 1e-9, 2) + 0 AS current_avg,
       round(earlier + sign(earlier) * 1e-9, 2) + 0 AS previous_avg,
       round(change + sign(change) * 1e-9, 2) + 0 AS pct_diff_avg,
       current_count, previous_count
FROM means
WHERE current_count > 0
