-- Every distinct CSV file with its first fault, and whether its run and it are the newest to be loadable or sound.
-- with: csv_records
WITH sizes AS (
    SELECT user_id, exported_at, file_name, header, count(*) - 1 AS record_count FROM csv_records GROUP BY ALL
), faults AS (
    SELECT DISTINCT ON (user_id, exported_at, file_name) * EXCLUDE (header)
    FROM csv_records
    WHERE NOT is_well_quoted OR len(fields) <> len(header)
    ORDER BY record_no
), files AS (
    SELECT user_id, exported_at, file_name, file_name[:-5] AS table_name, header, record_count,
           CASE WHEN header IS NULL THEN 'no_header' WHEN is_well_quoted THEN 'field_count'
                WHEN NOT is_well_quoted THEN 'bad_quote' END AS reason,
           record_no AS faulty_record, len(fields) AS faulty_width,
           count(reason) OVER (PARTITION BY user_id, exported_at) = 0 AS is_loadable
    FROM (SELECT DISTINCT user_id, exported_at, file_name FROM export_files WHERE ends_with(file_name, '.csv'))
    LEFT JOIN sizes USING (user_id, exported_at, file_name)
    LEFT JOIN faults USING (user_id, exported_at, file_name)
)
SELECT *, if(is_loadable, count(*) FILTER (is_loadable) OVER newer, NULL) AS loadable_age,
       if(reason IS NULL, count(*) FILTER (reason IS NULL) OVER newer, NULL) AS sound_age
FROM files
WINDOW newer AS (PARTITION BY user_id, file_name ORDER BY exported_at DESC)
