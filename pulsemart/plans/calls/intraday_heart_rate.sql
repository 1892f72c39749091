-- with: usable_calls
WITH answers AS (
    FROM usable_calls WHERE endpoint = 'heart_rates' AND calendar_date IS NOT NULL
), days AS (
    SELECT DISTINCT ON (user_id, calendar_date) user_id, calendar_date,
           (body ->> 'restingHeartRate')::BIGINT AS resting_heart_rate
    FROM answers
    ORDER BY called_at DESC, call_id DESC
), series AS (
    SELECT DISTINCT ON (user_id, calendar_date) user_id, calendar_date, body -> 'heartRateValues' AS pairs
    FROM answers
    WHERE json_array_length(body, '$.heartRateValues') > 0
    ORDER BY called_at DESC, call_id DESC
), readings AS (
    SELECT user_id, calendar_date, epoch_ms((value ->> 0)::BIGINT) AS measured_at,
           arg_max((value ->> 1)::BIGINT, key::INT) AS bpm
    FROM series, json_each(pairs)
    WHERE regexp_full_match(value::VARCHAR, '\[-?\d+,-?\d+\]')
    GROUP BY ALL
)
SELECT user_id, calendar_date, date_trunc('hour', measured_at) AS hour_start, resting_heart_rate,
       count(bpm) AS reading_count, min(bpm) AS min_bpm, avg(bpm) AS avg_bpm, max(bpm) AS max_bpm
FROM days LEFT JOIN readings USING (user_id, calendar_date)
GROUP BY ALL
