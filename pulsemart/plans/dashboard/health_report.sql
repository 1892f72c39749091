-- with: daily_answers, listed_activities
WITH summaries AS (
    SELECT user_id, calendar_date, body, coalesce((body ->> 'totalSteps')::BIGINT, 0) AS steps,
           coalesce((body ->> 'totalKilocalories')::BIGINT, 0) AS calories,
           coalesce((body ->> 'activeKilocalories')::BIGINT, 0) AS active_calories,
           round(coalesce((body ->> 'totalDistanceMeters')::DOUBLE, 0) / 1000 + 1e-9, 2) AS distance_km
    FROM daily_answers
    WHERE endpoint = 'user_summary' AND calendar_date BETWEEN DATE '2025-06-14' AND DATE '2025-06-20'
), today AS (
    SELECT user_id, endpoint, body FROM daily_answers WHERE calendar_date = DATE '2025-06-20'
), nights AS (
    SELECT user_id,
           round(coalesce((body ->> '$.dailySleepDTO.sleepTimeSeconds')::BIGINT, 0) / 3600 + 1e-9, 1) AS sleep_hours,
           round(coalesce((body ->> '$.dailySleepDTO.deepSleepSeconds')::BIGINT, 0) / 3600 + 1e-9, 1)
               AS deep_sleep_hours
    FROM today
    WHERE endpoint = 'sleep'
), trends AS (
    SELECT user_id, list({trend_date: calendar_date, steps: steps, calories: calories} ORDER BY calendar_date DESC)
               AS days
    FROM summaries
    WHERE json(body)::VARCHAR <> '{}'
    GROUP BY user_id
), recent AS (
    SELECT user_id, list(activity_id ORDER BY place) AS ids
    FROM listed_activities
    WHERE place <= 5 AND start_time IS NOT NULL
    GROUP BY user_id
), owned AS (
    SELECT user_id, list(coalesce(display_name, 'Unknown Device') ORDER BY device_id) AS names FROM devices GROUP BY ALL
)
SELECT user_id, if(a.full_name <> '', a.full_name, 'N/A') AS full_name,
       if(a.unit_system <> '', a.unit_system, 'N/A') AS unit_system,
       steps, calories, active_calories, distance_km, sleep_hours, deep_sleep_hours,
       (pulse.body ->> 'restingHeartRate')::BIGINT AS resting_hr, (pulse.body ->> 'maxHeartRate')::BIGINT AS max_hr,
       (stress.body ->> 'avgStressLevel')::BIGINT AS avg_stress,
       (stress.body ->> 'maxStressLevel')::BIGINT AS max_stress,
       (energy.body ->> '$[#-1].charged')::BIGINT AS charged, (energy.body ->> '$[#-1].drained')::BIGINT AS drained,
       coalesce(days, []) AS trend, coalesce(ids, []) AS recent_activity_ids, coalesce(names, []) AS device_names
FROM accounts a
LEFT JOIN (FROM summaries WHERE calendar_date = DATE '2025-06-20') USING (user_id)
LEFT JOIN nights USING (user_id)
LEFT JOIN (FROM today WHERE endpoint = 'heart_rates') pulse USING (user_id)
LEFT JOIN (FROM today WHERE endpoint = 'stress') stress USING (user_id)
LEFT JOIN (FROM today WHERE endpoint = 'body_battery') energy USING (user_id)
LEFT JOIN trends USING (user_id)
LEFT JOIN recent USING (user_id)
LEFT JOIN owned USING (user_id)
