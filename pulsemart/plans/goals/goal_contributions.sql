-- Every activity row with a start time once per weekly goal: what it adds, and whether it is remembered.
WITH marked AS (
    SELECT *, lower(activity_name) = 'martial arts' AS is_sauna, lower(activity_type) AS kind
    FROM activities
    WHERE start_time IS NOT NULL
)
SELECT activity_id, user_id, start_time, synced_at, date_trunc('week', start_time)::DATE AS week_start,
       unnest(['Cardio', 'Sauna', 'Flexibility', 'Strength']) AS goal_name,
       unnest([90, 60, 3, 3]) AS target,
       coalesce(unnest([(NOT is_sauna)::INT * vigorous_intensity_minutes, is_sauna::INT * duration_min,
                        (kind = 'pilates')::INT, (kind = 'strength_training')::INT]::DOUBLE[]), 0) AS amount,
       unnest([NOT is_sauna AND vigorous_intensity_minutes > 0, is_sauna,
               kind = 'pilates', kind = 'strength_training']) AS is_remembered
FROM marked
