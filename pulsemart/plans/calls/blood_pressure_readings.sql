-- with: pressure_measurements
SELECT DISTINCT ON (user_id, reading_id)
       user_id, reading_id, if(taken_at IS NULL, summary_date, split_part(taken_at, 'T', 1)) AS measured_on,
       systolic, diastolic, pulse,
       concat_ws(' ', systolic || '/' || diastolic, 'pulse ' || nullif(pulse, 0), 'at ' || taken_at,
                 '(' || notes || ')') AS reading_text
FROM pressure_measurements
WHERE reading_id <> 0 AND systolic <> 0 AND diastolic <> 0 AND measured_on <> ''
ORDER BY called_at DESC, call_id DESC, reading_no DESC
