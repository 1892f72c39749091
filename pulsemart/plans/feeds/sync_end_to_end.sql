-- with: synced_days as daily_stats, synced_activities as activities, accounts_with_rows as accounts
-- with: document_entries
SELECT e.*, (SELECT count(*) FROM daily_stats WHERE user_id = e.user_id) AS daily_rows,
       (SELECT count(*) FROM activities WHERE user_id = e.user_id) AS activity_rows,
       (SELECT coalesce(sum(length(activity_name)), 0)::BIGINT FROM activities WHERE user_id = e.user_id) AS name_chars
FROM document_entries e
