-- The daily store after its update, with the columns that answers do not fill.
-- with: daily_stats_upsert
SELECT *
FROM daily_stats_upsert
LEFT JOIN (SELECT DISTINCT user_id, stat_date, body_fat, youth_bonus FROM daily_stats) USING (user_id, stat_date)
