-- with: listed_activities
WITH chosen AS (
    SELECT DISTINCT ON (user_id) *
    FROM listed_activities
    WHERE place <= 20 AND regexp_matches(lower(activity_type), 'strength|training')
    ORDER BY user_id, place
), numbered AS (
    SELECT *, unnest(if(len(exercise_sets) > 0, generate_series(1, len(exercise_sets)), [0])) AS n FROM chosen
)
SELECT user_id, n::INT AS set_no, activity_id, place::INT AS list_rank, exercise_sets[n].category AS category,
       exercise_sets[n].set_count AS set_count, exercise_sets[n].reps AS reps,
       exercise_sets[n].max_weight_g AS max_weight_g
FROM numbered
