-- with: usable_calls
WITH objects AS (
    SELECT user_id, call_id, called_at, key::INT AS place,
           TRY_CAST(regexp_extract(value ->> 'date', '^\d{4}-\d\d-\d\d$') AS DATE) AS battery_date,
           (value ->> 'charged')::BIGINT AS charged, (value ->> 'drained')::BIGINT AS drained
    FROM (FROM usable_calls WHERE endpoint = 'body_battery' AND json_type(body) = 'ARRAY'), json_each(body)
), days AS (
    SELECT DISTINCT ON (user_id, battery_date) user_id, battery_date, charged, drained, charged - drained AS balance,
           count(DISTINCT call_id) OVER (PARTITION BY user_id, battery_date) AS answer_count
    FROM objects
    WHERE year(battery_date) > 0
    ORDER BY called_at DESC, call_id DESC, place DESC
)
SELECT d.*, sum(e.balance)::BIGINT AS balance_7d, count(e.balance)::INT AS days_7d
FROM days d JOIN days e ON e.user_id = d.user_id AND e.battery_date BETWEEN d.battery_date - 6 AND d.battery_date
GROUP BY ALL
