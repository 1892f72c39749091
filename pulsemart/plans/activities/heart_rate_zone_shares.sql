WITH zones AS (
    SELECT user_id, date_trunc('month', start_time)::DATE AS month_start, unnest([1, 2, 3, 4, 5]) AS zone_no,
           unnest([hr_zone_1_s, hr_zone_2_s, hr_zone_3_s, hr_zone_4_s, hr_zone_5_s]) AS spent
    FROM (SELECT DISTINCT * FROM activities WHERE start_time IS NOT NULL)
), months AS (
    SELECT user_id, month_start, zone_no, coalesce(sum(spent), 0)::BIGINT AS zone_seconds,
           count(*) FILTER (spent > 0) AS activity_count
    FROM zones
    GROUP BY ALL
)
SELECT *, zone_seconds / nullif(sum(zone_seconds) OVER (PARTITION BY user_id, month_start), 0) AS zone_share
FROM months
