-- with: metric_values
WITH points AS (
    SELECT DISTINCT user_id, metric, stat_date - DATE '2025-06-20' AS x, metric_value AS y
    FROM metric_values
    WHERE stat_date BETWEEN DATE '2025-03-29' AND DATE '2025-06-20' AND metric_value IS NOT NULL
), lines AS (
    SELECT user_id, metric, count(*) AS point_count, regr_slope(y, x) * 7 AS slope, regr_intercept(y, x) AS today,
           if(min(y) < max(y), regr_r2(y, x), NULL) AS fit
    FROM points
    GROUP BY ALL
)
SELECT user_id, metric, point_count, round(slope + sign(slope) * 1e-9, 4) + 0 AS slope_per_week,
       round(today + sign(today) * 1e-9, 4) + 0 AS fitted_today, round(fit + 1e-9, 4) AS r_squared
FROM lines
WHERE point_count >= 2
