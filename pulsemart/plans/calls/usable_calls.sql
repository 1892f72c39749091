-- The distinct calls that did not fail and hold valid JSON, with that JSON as body.
SELECT *, TRY_CAST(payload AS JSON) AS body
FROM (SELECT DISTINCT * FROM api_calls WHERE error_text IS NULL AND json_valid(payload))
