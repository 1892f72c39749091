SELECT user_id, date_trunc('week', start_time)::DATE AS week_start, count(*) AS activity_count,
       coalesce(sum(duration_min), 0) AS training_minutes,
       coalesce(sum(vigorous_intensity_minutes), 0)::BIGINT AS vigorous_minutes
FROM (SELECT DISTINCT * FROM activities)
WHERE synced_at < week_start + 10 AND week_start + 10 <= (SELECT max(synced_at) FROM activities)
GROUP BY ALL
