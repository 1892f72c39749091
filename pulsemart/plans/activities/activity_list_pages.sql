-- with: listed_activities
WITH pages AS (
    SELECT user_id, (place - 1) // 100 * 100 AS page_offset, count(*)::INT AS item_count,
           list(activity_id ORDER BY place) AS activity_ids,
           max(start_time) AS newest_start, min(start_time) AS oldest_start
    FROM listed_activities
    GROUP BY ALL
)
SELECT *, page_offset < max(page_offset) OVER (PARTITION BY user_id) AS has_more
FROM pages
