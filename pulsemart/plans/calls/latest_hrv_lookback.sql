-- with: daily_answers
WITH found AS (
    SELECT DISTINCT ON (user_id) *
    FROM daily_answers
    WHERE endpoint = 'hrv' AND calendar_date BETWEEN DATE '2025-05-22' AND DATE '2025-06-20'
    ORDER BY calendar_date DESC
)
SELECT user_id, calendar_date AS found_on, (DATE '2025-06-20' - calendar_date)::INT AS days_back,
       (body ->> 'lastNightAvg')::BIGINT AS last_night_avg, body ->> 'status' AS hrv_status
FROM accounts LEFT JOIN found USING (user_id)
