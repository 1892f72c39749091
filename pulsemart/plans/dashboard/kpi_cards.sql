-- with: kpi_dashboard
WITH views AS (
    SELECT user_id, metric, latest_date, unnest(['6w-avg', '1w-avg', 'latest']) AS view_name,
           unnest([current_6w_avg, avg_7d, latest_val]) AS shown,
           unnest([pct_diff_avg_6w, pct_diff_7d_vs_6w, pct_diff_latest_vs_6w]) AS change
    FROM kpi_dashboard
), texts AS (
    SELECT *, [rtrim(rtrim(printf('%.2f', x), '0'), '.') FOR x IN [shown, change]] AS printed,
           change * if(regexp_matches(metric, 'Stress|Fat|Age|Weight|Rate'), -1, 1) AS gain
    FROM views
)
SELECT user_id, metric, view_name, if(metric = 'Resting Heart Rate', 'Resting HR', metric) AS display_name,
       coalesce(latest_date::VARCHAR, '') AS date_text, coalesce(printed[1], '-') AS value_text,
       CASE sign(change) WHEN 1 THEN '▲ ' || printed[2] WHEN -1 THEN '▼ ' || printed[2] ELSE '- 0' END || '%'
           AS diff_text,
       CASE sign(change) WHEN 1 THEN 'up' WHEN -1 THEN 'down' END AS direction,
       CASE sign(gain) WHEN 1 THEN 'good' WHEN -1 THEN 'bad' ELSE 'neutral' END AS status
FROM texts
