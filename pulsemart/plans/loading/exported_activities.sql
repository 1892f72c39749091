-- The records of every sound activity export as typed values.
-- with: csv_records, judged_files
WITH picked AS (
    SELECT user_id, record_no, exported_at, sound_age, loadable_age,
           [nullif(fields[list_position(r.header, name)], '') FOR name IN
            ['ActivityId', 'StartTime', 'ActivityName', 'ActivityType', 'DurationMin', 'VigorousIntensityMinutes',
             'Distance (m)']] AS cells
    FROM csv_records r JOIN judged_files USING (user_id, exported_at, file_name)
    WHERE file_name = 'activities.csv' AND reason IS NULL AND record_no > 0
), parsed AS (
    SELECT *, [TRY_CAST(regexp_extract(c, '^[+-]?\d+$') AS BIGINT) FOR c IN cells] AS whole,
           [TRY_CAST(regexp_extract(c, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) FOR c IN cells] AS real
    FROM picked
)
SELECT user_id, record_no, exported_at, whole[1] AS activity_id,
       try_strptime(regexp_extract(cells[2], '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S') AS start_time,
       cells[3] AS activity_name, cells[4] AS activity_type, real[5] AS duration_min,
       whole[6] AS vigorous_intensity_minutes, real[7] AS distance_m, sound_age, loadable_age
FROM parsed
