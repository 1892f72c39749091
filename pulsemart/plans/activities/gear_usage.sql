SELECT gear_uuid, g.user_id, coalesce(display_name, 'Unknown') AS gear_name, count(activity_id) AS activity_count,
       round(coalesce(sum(duration_min * 60), 0) * 1000)::BIGINT // 1000 AS total_seconds,
       printf('%d:%02d:%02d', total_seconds // 3600, total_seconds // 60 % 60, total_seconds % 60) AS total_text,
       min(start_time) AS first_used, max(start_time) AS last_used
FROM gear g LEFT JOIN (SELECT DISTINCT * FROM activities) USING (gear_uuid)
GROUP BY gear_uuid, g.user_id, display_name
