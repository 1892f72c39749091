-- with: refreshed_accounts as accounts, refreshed_days as daily_stats, refreshed_activities as activities
-- with: document_entries
SELECT document_entries.*, exported_at
FROM document_entries JOIN accounts USING (user_id)
