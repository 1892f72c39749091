-- The activities that get a suggested type: the held-out ones and the untyped ones.
SELECT DISTINCT activity_id, user_id, nullif(lower(activity_type), 'other') AS known_type
FROM activities
WHERE start_time >= TIMESTAMP '2025-05-10' OR (start_time IS NOT NULL AND known_type IS NULL)
