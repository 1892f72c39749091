-- Per account, family and day the non-null entry of the newest readable dump.
WITH entries AS (
    SELECT user_id, dump_id, dumped_at, key[:-12] AS family, TRY_CAST(key[-10:] AS DATE) AS entry_date, value AS entry
    FROM (SELECT DISTINCT * FROM health_dumps WHERE json_type(TRY_CAST(body AS JSON)) = 'OBJECT'), json_each(body)
    WHERE regexp_full_match(key, '(?s).+_\d{4}-\d\d-\d\d') AND type <> 'NULL'
)
SELECT user_id, family, entry_date, dump_id, count(*) OVER day AS dump_count,
       list_sort(json_keys(entry)) AS field_names, entry
FROM entries
WHERE year(entry_date) > 0
WINDOW day AS (PARTITION BY user_id, family, entry_date)
QUALIFY row_number() OVER (day ORDER BY dumped_at DESC, dump_id DESC) = 1
