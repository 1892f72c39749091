WITH timed AS (
    SELECT DISTINCT *, date_trunc('week', start_time)::DATE AS week_start FROM activities WHERE start_time IS NOT NULL
), weeks AS (
    SELECT user_id, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM timed
    GROUP BY user_id
)
SELECT user_id, week_start, coalesce(sum(moderate_intensity_minutes), 0)::BIGINT AS moderate_minutes,
       coalesce(sum(vigorous_intensity_minutes), 0)::BIGINT AS vigorous_minutes, count(activity_id) AS activity_count,
       count(DISTINCT start_time::DATE) FILTER (vigorous_intensity_minutes > 0)::INT AS vigorous_days
FROM weeks LEFT JOIN timed USING (user_id, week_start)
GROUP BY ALL
