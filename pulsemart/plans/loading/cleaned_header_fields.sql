-- The header fields of each account's newest sound files with their cleaned names.
-- with: judged_files
WITH fields AS (
    SELECT user_id, file_name, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS source_name
    FROM judged_files
    WHERE sound_age = 1
)
SELECT *, if(source_name = '', '_',
             regexp_replace(translate(source_name, '!"$()*,./;?@[\]^`{}~', repeat('_', 20)), '\p{Cc}', '_', 'g'))
              AS cleaned_name,
       row_number() OVER (PARTITION BY user_id, file_name, lower(cleaned_name) ORDER BY column_no) > 1 AS collides
FROM fields
