WITH arrivals AS (
    SELECT user_id, synced_at, stat_date, NULL::TIMESTAMP AS start_time FROM (SELECT DISTINCT * FROM daily_stats)
    UNION ALL
    SELECT user_id, synced_at, NULL, start_time FROM (SELECT DISTINCT * FROM activities)
), latest AS (
    SELECT user_id, max(synced_at) AS last_synced_at,
           max(stat_date) FILTER (stat_date <= DATE '2025-06-20') AS last_stat_date,
           max(start_time) FILTER (start_time < TIMESTAMP '2025-06-21') AS last_activity_time,
           count(*) FILTER (coalesce(stat_date, start_time::DATE) > DATE '2025-06-20') AS future_rows
    FROM arrivals
    GROUP BY user_id
), calendar AS (
    SELECT user_id, unnest(generate_series(DATE '2025-03-29', DATE '2025-06-20', INTERVAL 1 DAY))::DATE AS day
    FROM accounts
), gaps AS (
    SELECT c.user_id,
           day - coalesce(max(stat_date) OVER (PARTITION BY c.user_id ORDER BY day), DATE '2025-03-28') AS gap_so_far
    FROM calendar c LEFT JOIN arrivals a ON a.user_id = c.user_id AND stat_date = day
)
SELECT user_id, last_synced_at, last_stat_date, last_activity_time,
       (DATE '2025-06-20' - last_stat_date)::INT AS days_behind, count(*) FILTER (gap_so_far = 0)::INT AS days_present,
       max(gap_so_far)::INT AS longest_gap_days, coalesce(latest.future_rows, 0) AS future_rows
FROM gaps LEFT JOIN latest USING (user_id)
GROUP BY ALL
