WITH days AS (
    SELECT DISTINCT user_id, stat_date, body_fat, vo2_max FROM daily_stats
), calendar AS (
    SELECT user_id, unnest(generate_series(min(stat_date), max(stat_date), INTERVAL 1 DAY))::DATE AS stat_date
    FROM days
    GROUP BY user_id
)
SELECT c.user_id, c.stat_date, own.user_id IS NOT NULL AS has_row,
       fat.body_fat, fat.stat_date AS body_fat_measured_on, vo2.vo2_max, vo2.stat_date AS vo2_max_measured_on
FROM calendar c
LEFT JOIN days own ON own.user_id = c.user_id AND own.stat_date = c.stat_date
ASOF LEFT JOIN (FROM days WHERE body_fat IS NOT NULL) fat ON fat.user_id = c.user_id AND fat.stat_date <= c.stat_date
ASOF LEFT JOIN (FROM days WHERE vo2_max IS NOT NULL) vo2 ON vo2.user_id = c.user_id AND vo2.stat_date <= c.stat_date
