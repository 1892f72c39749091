WITH sums AS (
    SELECT DISTINCT activity_id, user_id,
           total_sets, coalesce(list_sum([done.set_count FOR done IN exercise_sets]), 0)::BIGINT AS summed_sets,
           total_reps, coalesce(list_sum([done.reps FOR done IN exercise_sets]), 0)::BIGINT AS summed_reps
    FROM activities
)
SELECT *, coalesce(total_sets, 0) <> summed_sets AS sets_differ, coalesce(total_reps, 0) <> summed_reps AS reps_differ
FROM sums
WHERE sets_differ OR reps_differ
