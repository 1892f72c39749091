-- The newest usable call per account, endpoint and day asked for.
-- with: usable_calls
SELECT DISTINCT ON (user_id, endpoint, calendar_date) *
FROM usable_calls
WHERE calendar_date IS NOT NULL
ORDER BY called_at DESC, call_id DESC
