-- with: page_versions
WITH versions AS (
    SELECT DISTINCT activity_id, user_id, start_time, activity_name, activity_type, duration_min,
           vigorous_intensity_minutes, synced_at, false AS is_incoming
    FROM activities
    UNION ALL
    SELECT activity_id, user_id, start_time, activity_name, activity_type, duration_min,
           vigorous_intensity_minutes, fetched_at, true
    FROM page_versions
    WHERE age = 1
)
SELECT * EXCLUDE (is_incoming),
       if(count(*) OVER same = 1, if(is_incoming, 'inserted', 'untouched'), if(is_incoming, 'updated', 'stale'))
           AS outcome
FROM versions
WINDOW same AS (PARTITION BY activity_id)
QUALIFY row_number() OVER (same ORDER BY synced_at DESC, is_incoming DESC) = 1
