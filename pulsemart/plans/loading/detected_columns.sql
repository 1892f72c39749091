-- The columns of every sound file with their detected types.
-- with: csv_records, judged_files
WITH cells AS (
    SELECT user_id, file_name, exported_at, sound_age, generate_subscripts(fields, 1)::INT AS column_no,
           unnest(r.header) AS source_name, unnest(if(record_no > 0, fields, [])) AS cell
    FROM csv_records r JOIN judged_files USING (user_id, exported_at, file_name)
    WHERE reason IS NULL
), forms AS (
    SELECT *, regexp_full_match(cell, '[+-]?\d+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL AS is_whole,
           regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number,
           regexp_full_match(cell, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
               AND coalesce(year(TRY_CAST(cell[:10] AS DATE)), 0) > 0 AS is_time
    FROM cells
)
SELECT user_id, file_name, exported_at, sound_age, column_no, source_name,
       CASE WHEN bool_and(is_whole) FILTER (cell <> '') THEN 'bigint'
            WHEN bool_and(is_number) FILTER (cell <> '') THEN 'double'
            WHEN bool_and(lower(cell) IN ('true', 'false')) FILTER (cell <> '') THEN 'boolean'
            WHEN bool_and(is_time AND length(cell) = 10) FILTER (cell <> '') THEN 'date'
            WHEN bool_and(is_time) FILTER (cell <> '') THEN 'timestamp' ELSE 'string' END AS detected_type,
       count(*) FILTER (cell <> '') AS filled_cells, count(*) FILTER (cell = '') AS empty_cells
FROM forms
GROUP BY ALL
