-- with: period_figures
WITH paired AS (
    SELECT c.user_id, c.metric, c.newest.day AS latest_on, c.n AS current_n, p.n AS previous_n,
           [round(x + sign(x) * 1e-9, 2) + 0 FOR x IN [
               c.mean, p.mean, if(abs(p.mean) > 1e-9, (c.mean - p.mean) / p.mean * 100, NULL),
               c.low, p.low, if(abs(p.low) > 1e-9, (c.low - p.low) / p.low * 100, NULL),
               c.high, p.high, if(abs(p.high) > 1e-9, (c.high - p.high) / p.high * 100, NULL),
               c.newest.reading, c.n / 42 * 100, p.n / 42 * 100]] AS shown
    FROM (FROM period_figures WHERE is_current) c
    LEFT JOIN (FROM period_figures WHERE NOT is_current) p USING (user_id, metric)
)
SELECT user_id, metric,
       shown[1] AS current_avg, shown[2] AS previous_avg, shown[3] AS pct_diff_avg,
       shown[4] AS current_min, shown[5] AS previous_min, shown[6] AS pct_diff_min,
       shown[7] AS current_max, shown[8] AS previous_max, shown[9] AS pct_diff_max,
       latest_on AS current_latest_date, shown[10] AS current_latest,
       current_n AS current_record_count, shown[11] AS current_record_pct,
       previous_n AS previous_record_count, shown[12] AS previous_record_pct
FROM paired
