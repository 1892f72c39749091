WITH uses AS (
    SELECT gear_uuid, row_number() OVER so_far AS use_no, activity_id,
           concat_ws(' | ', coalesce(strftime(start_time, '%Y-%m-%d %H:%M:%S'), 'Unknown'), nullif(activity_name, ''))
               AS activity_text,
           [round(coalesce(minutes, 0) * 60000)::BIGINT // 1000
            FOR minutes IN [duration_min, sum(duration_min) OVER so_far]] AS lengths
    FROM (SELECT DISTINCT * FROM activities WHERE gear_uuid IS NOT NULL)
    WINDOW so_far AS (PARTITION BY gear_uuid ORDER BY start_time NULLS FIRST, activity_id)
), texts AS (
    SELECT *, [printf('%d:%02d:%02d', s // 3600, s // 60 % 60, s % 60) FOR s IN lengths] AS shown FROM uses
)
SELECT gear_uuid, use_no, activity_id, activity_text, shown[1] AS duration_text, shown[2] AS total_text
FROM texts
