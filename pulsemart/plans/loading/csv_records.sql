-- The records of every distinct CSV file, the header being record 0. A line goes on while a quote is open.
WITH files AS (
    SELECT DISTINCT user_id, exported_at, file_name, string_split(file_text, chr(10)) AS lines
    FROM export_files
    WHERE ends_with(file_name, '.csv')
), lines AS (
    SELECT * EXCLUDE (lines), len(lines) AS line_count, generate_subscripts(lines, 1) AS n, unnest(lines) AS line
    FROM files
), quotes AS (
    SELECT *, length(line) - length(replace(line, '"', '')) AS own,
           sum(own) OVER (PARTITION BY user_id, exported_at, file_name ORDER BY n) - own AS earlier
    FROM lines
), starts AS (
    SELECT *, max(if(earlier % 2 = 0, n, 0)) OVER (PARTITION BY user_id, exported_at, file_name ORDER BY n) AS start
    FROM quotes
), records AS (
    SELECT user_id, exported_at, file_name, start,
           regexp_replace(string_agg(line || if(n < line_count, chr(10), ''), '' ORDER BY n), '\r?\n$', '') AS record
    FROM starts
    GROUP BY ALL
)
SELECT user_id, exported_at, file_name, (row_number() OVER file - 1)::INT AS record_no,
       regexp_full_match(record || ',', '(("([^"]|"")*"|[^",]*),)+') AS is_well_quoted,
       [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields,
       first(fields) OVER file AS header
FROM records
WHERE record <> ''
WINDOW file AS (PARTITION BY user_id, exported_at, file_name ORDER BY start)
