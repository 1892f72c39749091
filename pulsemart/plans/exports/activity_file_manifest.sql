WITH wanted AS (
    SELECT *, unnest(['GPX', 'TCX', 'ORIGINAL', 'CSV']) AS file_format
    FROM (SELECT DISTINCT * FROM activities)
    WHERE activity_id <> 0 AND start_time::DATE BETWEEN DATE '2025-06-13' AND DATE '2025-06-20'
)
SELECT activity_id, file_format, user_id, coalesce(activity_name, 'Unknown') AS activity_name,
       strftime(start_time, '%Y-%m-%d %H-%M-%S_') || activity_id || '_ACTIVITY.'
           || if(file_format = 'ORIGINAL', 'zip', lower(file_format)) AS file_name
FROM wanted
