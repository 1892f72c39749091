SELECT endpoint, date_trunc('hour', called_at) AS hour_start, count(*) AS call_count, count(error_text) AS failed_calls,
       count(error_text) FILTER (status_code = 429) AS rate_limited_calls,
       count(error_text) FILTER (status_code IN (401, 403)) AS auth_failures,
       count(error_text) FILTER (status_code // 100 = 5) AS server_errors, failed_calls / call_count AS failure_share
FROM (SELECT DISTINCT * FROM api_calls)
GROUP BY endpoint, hour_start
