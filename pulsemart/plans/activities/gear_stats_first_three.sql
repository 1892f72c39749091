WITH oldest AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at, gear_uuid)::INT AS gear_no
    FROM gear
    QUALIFY gear_no <= 3
)
SELECT g.user_id, gear_no, gear_uuid, coalesce(display_name, 'Unknown') AS gear_name,
       count(activity_id) AS activity_count, coalesce(sum(distance_m), 0) / 1000 AS total_distance_km,
       last(activity_id ORDER BY start_time, activity_id) FILTER (start_time IS NOT NULL) AS last_activity_id
FROM oldest g LEFT JOIN (SELECT DISTINCT * FROM activities) USING (gear_uuid)
GROUP BY ALL
