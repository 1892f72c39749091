WITH RECURSIVE readable AS (
    SELECT workout_id, user_id, TRY_CAST(body AS JSON) AS document FROM workouts WHERE json_type(document) = 'OBJECT'
), steps AS (
    SELECT workout_id, 1 AS depth, 1::HUGEINT AS runs,
           unnest(json_extract(document, '$.workoutSegments[*].workoutSteps[*]')) AS step
    FROM readable
    UNION ALL
    SELECT workout_id, depth + 1, runs * coalesce((step ->> 'numberOfIterations')::BIGINT, 1),
           unnest(json_extract(step, '$.workoutSteps[*]'))
    FROM steps
    WHERE (step ->> 'stepType') = 'repeat'
), described AS (
    SELECT *, (step ->> 'stepType') IS DISTINCT FROM 'repeat' AS is_plain, step ->> 'endCondition' AS ends_by,
           runs * (step ->> 'endConditionValue')::BIGINT AS planned
    FROM steps
    WHERE json_type(step) = 'OBJECT'
)
SELECT workout_id, user_id, count(*) FILTER (is_plain) AS plain_steps, count(*) FILTER (NOT is_plain) AS repeat_groups,
       coalesce(max(depth), 0) AS max_depth, coalesce(sum(runs) FILTER (is_plain), 0)::BIGINT AS executed_steps,
       coalesce(sum(planned) FILTER (is_plain AND ends_by = 'time'), 0)::BIGINT AS planned_seconds,
       coalesce(sum(planned) FILTER (is_plain AND ends_by = 'distance'), 0)::BIGINT AS planned_meters
FROM readable LEFT JOIN described USING (workout_id)
GROUP BY ALL
