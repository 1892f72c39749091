WITH efforts AS (
    SELECT user_id, lower(activity_type) AS activity_type, activity_id, start_time,
           unnest(['distance', 'duration', 'calories']) AS record_kind,
           unnest([distance_m, duration_min, calories]) AS record_value
    FROM (SELECT DISTINCT * FROM activities WHERE start_time IS NOT NULL AND activity_type IS NOT NULL)
)
SELECT user_id, activity_type, record_kind, record_value, activity_id, start_time AS set_at,
       max(record_value) OVER (kind ORDER BY start_time, activity_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS previous_record
FROM efforts
WHERE record_value > 0
WINDOW kind AS (PARTITION BY user_id, activity_type, record_kind)
QUALIFY row_number() OVER (kind ORDER BY record_value DESC, start_time, activity_id) = 1
