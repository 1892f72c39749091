-- Every version of an activity in the readable pages; age 1 is the newest.
WITH items AS (
    SELECT page_id, user_id, fetched_at, n, item, (item ->> 'activityId')::BIGINT AS activity_id
    FROM (SELECT DISTINCT * FROM activity_pages),
         unnest(json_extract(TRY_CAST(body AS JSON), '$[*]')) WITH ORDINALITY listed(item, n)
    WHERE activity_id <> 0
)
SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC, page_id DESC, n DESC) AS age,
       try_strptime(item ->> 'startTimeLocal', ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) AS start_time,
       item ->> 'activityName' AS activity_name, item ->> '$.activityType.typeKey' AS activity_type,
       (item ->> 'duration')::DOUBLE / 60 AS duration_min,
       (item ->> 'vigorousIntensityMinutes')::BIGINT AS vigorous_intensity_minutes
FROM items
