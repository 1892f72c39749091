-- with: judged_files
WITH runs AS (
    SELECT user_id, exported_at,
           CASE WHEN count(reason) > 0 THEN 'failed' WHEN count(file_name) = 0 THEN 'empty' ELSE 'committed' END
               AS status,
           count(file_name)::INT AS csv_files, count(reason)::INT AS broken_files,
           min(file_name) FILTER (reason IS NOT NULL) AS first_broken_file,
           coalesce(sum(record_count) FILTER (is_loadable), 0)::BIGINT AS rows_loaded
    FROM (SELECT DISTINCT user_id, exported_at FROM export_files) LEFT JOIN judged_files USING (user_id, exported_at)
    GROUP BY ALL
)
SELECT *, max(exported_at) FILTER (status = 'committed') OVER (PARTITION BY user_id ORDER BY exported_at) AS visible_run
FROM runs
