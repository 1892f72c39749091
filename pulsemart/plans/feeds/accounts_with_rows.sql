-- The accounts that have daily rows or activities.
SELECT user_id FROM daily_stats UNION SELECT user_id FROM activities
