-- with: page_versions
SELECT activity_id, user_id, activity_name, activity_type, duration_min,
       min(fetched_at) OVER same AS first_fetched_at, max(fetched_at) OVER same AS last_fetched_at,
       count(DISTINCT page_id) OVER same AS page_count
FROM page_versions
WINDOW same AS (PARTITION BY activity_id)
QUALIFY age = 1
