-- with: usable_calls
WITH answers AS (
    SELECT DISTINCT ON (device_id, endpoint) device_id, endpoint, body
    FROM usable_calls
    WHERE endpoint = 'device_settings' OR calendar_date = DATE '2025-06-20'
    ORDER BY called_at DESC, call_id DESC
)
SELECT device_id, user_id, coalesce(display_name, 'Device ' || device_id) AS device_name,
       settings.body ->> 'timeFormat' AS time_format, (settings.body ->> 'alarmCount')::BIGINT AS alarm_count,
       (solar.body ->> 'solarMinutes')::BIGINT AS solar_minutes, last_used,
       last_used IS NOT NULL
           AND row_number() OVER (PARTITION BY user_id ORDER BY last_used DESC NULLS LAST, device_id DESC) = 1
           AS is_last_used
FROM devices
LEFT JOIN (FROM answers WHERE endpoint = 'device_settings') settings USING (device_id)
LEFT JOIN (FROM answers WHERE endpoint = 'device_solar') solar USING (device_id)
LEFT JOIN (SELECT device_id, max(start_time) AS last_used FROM activities GROUP BY ALL) USING (device_id)
