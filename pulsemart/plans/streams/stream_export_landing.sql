-- with: judged_files
SELECT user_id, table_name, max(exported_at) FILTER (sound_age = 1) AS exported_at,
       max(record_count) FILTER (sound_age = 1) AS rows_loaded, count(*) AS files_seen, count(reason) AS files_broken
FROM judged_files
GROUP BY user_id, table_name
