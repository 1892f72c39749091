WITH spans AS (
    SELECT DISTINCT user_id, activity_id, device_id, date_trunc('second', start_time) AS starts,
           (round(duration_min * 60000 + 1e-6)::HUGEINT // 1000)::BIGINT AS seconds,
           epoch(starts)::BIGINT AS first_second, first_second + seconds AS end_second
    FROM activities
    WHERE start_time IS NOT NULL AND seconds > 0
), openings AS (
    SELECT DISTINCT user_id, starts
    FROM spans s
    WHERE NOT EXISTS (
        FROM spans e WHERE e.user_id = s.user_id AND e.first_second < s.first_second AND e.end_second > s.first_second)
)
SELECT user_id, openings.starts AS group_start, count(*) AS activity_count, count(DISTINCT device_id) AS device_count,
       sum(seconds)::BIGINT AS recorded_seconds, max(end_second) - min(first_second) AS covered_seconds,
       recorded_seconds - covered_seconds AS surplus_seconds,
       first(activity_id ORDER BY seconds DESC, activity_id) AS main_activity_id
FROM spans ASOF JOIN openings USING (user_id, starts)
GROUP BY user_id, openings.starts
HAVING count(*) > 1
