WITH rules(for_upload, turn, code, words) AS (
    VALUES (false, 1, 400, 'Bad Request'), (false, 2, 401, ''), (false, 3, 403, ''), (false, 4, 404, ''),
           (false, 5, 429, ''), (false, 6, 500, ''), (false, 7, 503, ''),
           (true, 1, 409, '409 Client Error: Conflict'), (true, 2, 413, 'Request Entity Too Large'),
           (true, 3, 422, 'Unprocessable Entity'), (true, 4, 400, 'Bad Request'), (true, 5, 401, 'Unauthorized'),
           (true, 6, 429, 'Too Many Requests')
)
SELECT call_id, user_id, endpoint, coalesce(arg_min(code, turn)::VARCHAR, 'other') AS error_class
FROM api_calls
LEFT JOIN rules ON for_upload = (endpoint = 'upload_activity')
    AND (status_code = code
         OR (NOT for_upload OR status_code IS NULL)
            AND contains(error_text, code::VARCHAR) AND contains(error_text, words))
WHERE error_text IS NOT NULL
GROUP BY ALL
