-- The distinct activities with their place in the account's list, from 1.
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY start_time DESC NULLS LAST, activity_id DESC) AS place
FROM (SELECT DISTINCT * FROM activities)
