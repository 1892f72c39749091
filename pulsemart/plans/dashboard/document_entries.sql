-- The label and headline figure of every row of the three dashboard views, numbered in document order.
-- with: kpi_period_compare, week_progress, week_progress_history
WITH entries AS (
    SELECT user_id, 'health_kpis' AS doc_id, metric AS label, current_avg AS figure, NULL::DATE AS week_start
    FROM kpi_period_compare
    UNION ALL
    SELECT user_id, 'week_progress', goal_name, percentage, NULL FROM week_progress
    UNION ALL
    SELECT user_id, 'week_progress_historical', week_start::VARCHAR, total_completion_pct, week_start
    FROM week_progress_history
)
SELECT user_id, doc_id, row_number() OVER (PARTITION BY user_id, doc_id ORDER BY week_start DESC, label)::INT
           AS entry_no,
       label, figure
FROM entries
