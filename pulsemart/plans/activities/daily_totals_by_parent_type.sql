SELECT user_id, start_time::DATE AS activity_date, coalesce(parent.type_key, own.type_key, 'unknown') AS parent_type,
       count(*) AS activity_count, coalesce(sum(duration_min * 60), 0) AS duration_seconds,
       coalesce(sum(distance_m), 0) AS distance_m
FROM (SELECT DISTINCT * FROM activities)
LEFT JOIN activity_types own ON own.type_key = lower(activity_type)
LEFT JOIN activity_types parent ON parent.type_id = own.parent_type_id
WHERE start_time::DATE BETWEEN DATE '2025-06-13' AND DATE '2025-06-20'
GROUP BY ALL
