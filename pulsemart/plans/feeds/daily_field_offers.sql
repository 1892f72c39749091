-- What each usable call says about a column of the daily table.
-- with: usable_calls
WITH sources(endpoint, field, path) AS (
    VALUES ('max_metrics', 'vo2_max', '$.vo2Max'), ('heart_rates', 'resting_heart_rate', '$.restingHeartRate'),
           ('stress', 'average_stress', '$.avgStressLevel'), ('sleep', 'sleep_score', '$.dailySleepDTO.sleepScore'),
           ('user_summary', 'total_steps', '$.totalSteps')
)
SELECT user_id, calendar_date AS stat_date, called_at, call_id, field, (body ->> path)::DOUBLE AS offered
FROM usable_calls JOIN sources USING (endpoint)
WHERE calendar_date IS NOT NULL
