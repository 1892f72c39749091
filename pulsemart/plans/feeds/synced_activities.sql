-- The activity store after its update, as a CSV file can carry it.
-- with: activities_upsert
SELECT * REPLACE (date_trunc('second', start_time) AS start_time, nullif(activity_name, '') AS activity_name,
                  nullif(activity_type, '') AS activity_type)
FROM activities_upsert
