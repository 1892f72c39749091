-- with: listed_activities
WITH counts AS (
    SELECT user_id, count(*) AS activities FROM listed_activities GROUP BY user_id
), active AS (
    SELECT user_id, list(gear_uuid ORDER BY created_at, gear_uuid) AS pieces
    FROM gear
    WHERE gear_status_name = 'active'
    GROUP BY user_id
)
SELECT user_id, coalesce(counts.activities, 0) AS activity_count, activity_id AS last_activity_id,
       start_time AS last_start_time, activity_name AS last_activity_name, activity_type AS last_activity_type,
       coalesce(len(pieces), 0) AS active_gear_count, pieces[1] AS active_gear_uuid
FROM accounts
LEFT JOIN counts USING (user_id)
LEFT JOIN (FROM listed_activities WHERE place = 1 AND start_time IS NOT NULL) USING (user_id)
LEFT JOIN active USING (user_id)
