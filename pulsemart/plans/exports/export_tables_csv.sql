WITH exported AS (
    SELECT 'daily_stats' AS table_name, user_id, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells,
           0 AS letters, stat_date AS day, total_steps AS counted
    FROM (SELECT DISTINCT * FROM daily_stats)
    UNION ALL
    SELECT 'activities', user_id, list_value(UNPACK(COLUMNS(*)::VARCHAR)),
           length(concat(activity_name, activity_type, gear_uuid)), start_time::DATE, vigorous_intensity_minutes
    FROM (SELECT DISTINCT * EXCLUDE (exercise_sets) FROM activities)
)
SELECT table_name, user_id, count(*) AS row_count, sum(len(cells) - list_count(cells))::BIGINT AS null_cells,
       sum(letters)::BIGINT AS text_length, min(day) AS first_date, max(day) AS last_date,
       coalesce(sum(counted), 0)::BIGINT AS amount
FROM exported
GROUP BY ALL
