-- with: period_figures
WITH paired AS (
    SELECT c.user_id, c.metric, c.newest.day AS latest_date,
           [round(x + sign(x) * 1e-9, 2) + 0 FOR x IN [
               c.newest.reading, c.mean, if(abs(p.mean) > 1e-9, (c.mean - p.mean) / p.mean * 100, NULL),
               c.recent_mean, if(abs(c.mean) > 1e-9, (c.recent_mean - c.mean) / c.mean * 100, NULL),
               if(abs(c.mean) > 1e-9, (c.newest.reading - c.mean) / c.mean * 100, NULL)]] AS shown
    FROM (FROM period_figures WHERE is_current) c
    LEFT JOIN (FROM period_figures WHERE NOT is_current) p USING (user_id, metric)
)
SELECT user_id, metric, latest_date, shown[1] AS latest_val, shown[2] AS current_6w_avg, shown[3] AS pct_diff_avg_6w,
       shown[4] AS avg_7d, shown[5] AS pct_diff_7d_vs_6w, shown[6] AS pct_diff_latest_vs_6w
FROM paired
