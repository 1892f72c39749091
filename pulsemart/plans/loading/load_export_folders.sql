-- with: csv_records, judged_files
WITH loads AS (
    SELECT *, max(loadable_age) OVER (PARTITION BY user_id, file_name) AS load_count
    FROM judged_files
    QUALIFY loadable_age = 1
)
SELECT user_id, table_name, exported_at, len(loads.header)::INT AS column_count, record_count AS rows_loaded,
       sum(if(record_no = 0, 0, len([f FOR f IN fields IF f = ''])))::BIGINT AS empty_cells, load_count
FROM loads JOIN csv_records USING (user_id, exported_at, file_name)
GROUP BY ALL
