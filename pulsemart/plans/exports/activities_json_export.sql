SELECT activity_id, user_id, strftime(start_time, '%Y-%m-%dT%H:%M:%S') AS start_text,
       strftime(synced_at, '%Y-%m-%dT%H:%M:%S') AS synced_text, activity_name, duration_min,
       len(exercise_sets)::INT AS exercise_count, (len(cells) - list_count(cells))::INT AS null_fields
FROM (SELECT DISTINCT *, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM activities)
