SELECT DISTINCT call_id, user_id, called_at, error_text IS NULL AS ok,
       endpoint || '(' || concat_ws(', ', device_id, plan_id, calendar_date) || if(ok, ')', ') [ERROR]') AS header,
       if(ok, coalesce(payload, '{}'), json_object('error', error_text)::VARCHAR) AS body
FROM api_calls
