-- with: call_error_classes
WITH attempts AS (
    SELECT c.*, coalesce(error_class, if(NOT json_valid(payload), 'malformed', NULL)) AS problem
    FROM (SELECT DISTINCT * FROM api_calls WHERE endpoint <> 'upload_activity') c
    LEFT JOIN call_error_classes USING (call_id)
)
SELECT user_id, endpoint, device_id, plan_id, calendar_date, count(*) AS attempts, max(called_at) AS last_called_at,
       last(problem ORDER BY called_at, call_id) AS last_problem,
       CASE WHEN last_problem = '401' THEN 'sign_in' WHEN last_problem IN ('400', '403', '404') THEN 'give_up'
            WHEN last_problem = '429' THEN 'wait' ELSE 'retry' END AS next_step
FROM attempts
GROUP BY user_id, endpoint, device_id, plan_id, calendar_date
HAVING count(problem) = count(*)
