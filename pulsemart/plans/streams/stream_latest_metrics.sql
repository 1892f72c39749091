-- with: metric_values
SELECT user_id, metric, stat_date AS latest_date, metric_value AS latest_value,
       lead(stat_date) OVER backwards AS previous_date, lead(metric_value) OVER backwards AS previous_value
FROM (SELECT DISTINCT * FROM metric_values WHERE metric_value IS NOT NULL)
WINDOW backwards AS (PARTITION BY user_id, metric ORDER BY stat_date DESC)
QUALIFY row_number() OVER backwards = 1
