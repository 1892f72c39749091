-- with: usable_calls
WITH plans AS (
    SELECT call_id, plan_id, n, (plan ->> 'trainingPlanId')::BIGINT AS listed_id, plan ->> 'name' AS listed_name,
           plan ->> 'trainingPlanCategory' AS category
    FROM usable_calls, unnest(json_extract(body, '$.trainingPlanList[*]')) WITH ORDINALITY listed(plan, n)
), chosen AS (
    SELECT DISTINCT ON (call_id) * EXCLUDE (plan_id)
    FROM plans
    WHERE listed_id = coalesce(plan_id, listed_id)
    ORDER BY if(plan_id IS NULL, -n, n)
)
SELECT call_id, user_id,
       CASE WHEN plan_id IS NULL THEN 'most_recent' WHEN listed_id IS NULL THEN 'not_listed' ELSE 'found' END
           AS resolution,
       coalesce(plan_id, listed_id) AS chosen_plan_id,
       coalesce(listed_name, listed_id::VARCHAR, 'Plan ' || plan_id) AS plan_name,
       category, if(category = 'FBT_ADAPTIVE', 'adaptive', 'standard') AS route
FROM usable_calls LEFT JOIN chosen USING (call_id)
WHERE endpoint = 'training_plans' AND chosen_plan_id IS NOT NULL
