-- with: detected_columns
WITH named AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, file_name, sound_age, source_name ORDER BY column_no)::INT
                  AS name_no
    FROM detected_columns
), runs AS (
    SELECT user_id, file_name, sound_age, exported_at AS new_run,
           lag(exported_at) OVER (PARTITION BY user_id, file_name ORDER BY exported_at) AS old_run
    FROM named
    WHERE column_no = 1
), compared AS (
    SELECT user_id, file_name, sound_age, source_name, name_no, o.detected_type AS old_type, n.detected_type AS new_type
    FROM named n
    FULL JOIN (SELECT * REPLACE (sound_age - 1 AS sound_age) FROM named) o
        USING (user_id, file_name, sound_age, source_name, name_no)
)
SELECT user_id, file_name, new_run, source_name, name_no, old_run, old_type, new_type,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed'
            WHEN new_type = 'string' OR old_type || new_type IN ('bigintdouble', 'datetimestamp') THEN 'widened'
            WHEN old_type = 'string' OR new_type || old_type IN ('bigintdouble', 'datetimestamp') THEN 'narrowed'
            ELSE 'retyped' END AS change_kind
FROM compared JOIN runs USING (user_id, file_name, sound_age)
WHERE old_type IS DISTINCT FROM new_type
