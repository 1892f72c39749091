-- with: metric_values
WITH members AS (
    SELECT v.*, stat_date >= DATE '2025-05-10' AS is_current,
           unnest(['all', if(birth_date <= DATE '2025-06-20',
                             year(age(DATE '2025-06-20', birth_date)) // 10 * 10 || 's', 'unknown')]) AS cohort
    FROM metric_values v LEFT JOIN accounts USING (user_id)
    WHERE stat_date >= DATE '2025-03-29' AND metric_value IS NOT NULL
), means AS (
    SELECT cohort, metric,
           avg(metric_value) FILTER (is_current) AS later,
           avg(metric_value) FILTER (NOT is_current) AS earlier,
           count(DISTINCT user_id) FILTER (is_current) AS current_accounts,
           count(DISTINCT user_id) FILTER (NOT is_current) AS previous_accounts,
           if(abs(earlier) > 1e-9, (later - earlier) / earlier * 100, NULL) AS change
    FROM members
    GROUP BY cohort, metric
)
SELECT cohort, metric,
       round(later + sign(later) * 1e-9, 2) + 0 AS current_avg,
       round(earlier + sign(earlier) * 1e-9, 2) + 0 AS previous_avg,
       round(change + sign(change) * 1e-9, 2) + 0 AS pct_diff_avg,
       current_accounts, previous_accounts
FROM means
WHERE current_accounts > 0
