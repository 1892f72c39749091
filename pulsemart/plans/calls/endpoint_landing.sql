SELECT endpoint, calendar_date, count(*) AS call_count, count(error_text) AS failed_calls,
       count(*) FILTER (error_text IS NULL AND payload IS NULL) AS no_data_calls,
       count(*) FILTER (error_text IS NULL AND NOT json_valid(payload)) AS malformed_calls,
       count(*) FILTER (error_text IS NULL AND json_valid(payload)) AS usable_calls,
       count(DISTINCT user_id) AS account_count, coalesce(sum(length(payload)), 0)::BIGINT AS payload_chars,
       max(called_at) AS last_called_at
FROM (SELECT DISTINCT * FROM api_calls)
GROUP BY ALL
