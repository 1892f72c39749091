SELECT user_id, done.category AS category, count(DISTINCT activity_id) AS activity_count,
       coalesce(sum(done.set_count), 0)::BIGINT AS total_sets, coalesce(sum(done.reps), 0)::BIGINT AS total_reps,
       coalesce(sum(done.volume_g), 0) / 1000 AS total_volume_kg, max(done.max_weight_g) / 1000 AS max_weight_kg,
       max(start_time) AS last_done
FROM (SELECT user_id, activity_id, start_time, unnest(exercise_sets) AS done FROM (SELECT DISTINCT * FROM activities))
WHERE done IS NOT NULL
GROUP BY ALL
