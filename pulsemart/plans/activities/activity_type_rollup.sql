WITH RECURSIVE climb AS (
    SELECT type_id, type_key, type_id AS reached, [type_id] AS path FROM activity_types
    UNION ALL
    SELECT climb.type_id, climb.type_key, parent.type_id, list_append(path, parent.type_id)
    FROM climb
    JOIN activity_types here ON here.type_id = reached
    JOIN activity_types parent ON parent.type_id = here.parent_type_id
    WHERE NOT list_contains(path, parent.type_id)
), rooted AS (
    SELECT climb.type_id, root.type_key AS root_key, (len(path) - 1)::INT AS tree_depth
    FROM climb
    JOIN activity_types root ON root.type_id = reached
    ANTI JOIN activity_types above ON above.type_id = root.parent_type_id AND above.type_id <> root.type_id
), subtrees AS (
    SELECT reached AS type_id, count(activity_id) FILTER (climb.type_id = reached) AS own_activities,
           count(activity_id) AS subtree_activities, coalesce(sum(duration_min), 0) AS subtree_minutes,
           count(DISTINCT user_id) AS subtree_accounts
    FROM climb LEFT JOIN (SELECT DISTINCT * FROM activities) ON lower(activity_type) = type_key
    GROUP BY reached
)
SELECT type_id, type_key, root_key, tree_depth, own_activities, subtree_activities, subtree_minutes, subtree_accounts
FROM activity_types LEFT JOIN rooted USING (type_id) JOIN subtrees USING (type_id)
