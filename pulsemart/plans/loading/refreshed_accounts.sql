-- The accounts that have a run without a broken file, with the newest such run.
-- with: refresh_run_ledger
SELECT user_id, max(exported_at) AS exported_at
FROM refresh_run_ledger
WHERE status <> 'failed'
GROUP BY user_id
