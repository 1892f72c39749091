SELECT user_id, grouping(kind) = 1 AS is_total, kind AS activity_type, count(*) AS activity_count,
       sum(distance_m) AS sum_distance_m, avg(distance_m) AS avg_distance_m,
       min(distance_m) AS min_distance_m, max(distance_m) AS max_distance_m,
       sum(duration_min) AS sum_duration_min, avg(duration_min) AS avg_duration_min,
       min(duration_min) AS min_duration_min, max(duration_min) AS max_duration_min
FROM (SELECT DISTINCT *, lower(activity_type) AS kind FROM activities)
WHERE start_time::DATE BETWEEN DATE '2025-06-13' AND DATE '2025-06-20'
GROUP BY user_id, ROLLUP (kind)
