-- Every blood pressure measurement of every usable call, numbered within its call.
-- with: usable_calls
SELECT call_id, user_id, called_at, row_number() OVER (PARTITION BY call_id ORDER BY s.n, m.n)::INT AS reading_no,
       (reading ->> 'version')::BIGINT AS reading_id, (reading ->> 'systolic')::BIGINT AS systolic,
       (reading ->> 'diastolic')::BIGINT AS diastolic, (reading ->> 'pulse')::BIGINT AS pulse,
       nullif(reading ->> 'measurementTimestampLocal', '') AS taken_at, nullif(reading ->> 'notes', '') AS notes,
       summary ->> 'startDate' AS summary_date
FROM usable_calls,
     unnest(json_extract(body, '$.measurementSummaries[*]')) WITH ORDINALITY s(summary, n),
     unnest(json_extract(summary, '$.measurements[*]')) WITH ORDINALITY m(reading, n)
WHERE endpoint = 'blood_pressure' AND json_type(reading) = 'OBJECT'
