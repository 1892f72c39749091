WITH pairs AS (
    SELECT goal_id, g.user_id, weekly_target, start_time,
           CASE match_field WHEN 'name' THEN activity_name WHEN 'type' THEN activity_type END AS compared,
           CASE WHEN activity_id IS NOT NULL
                 AND (match_field IS NULL OR (lower(compared) = lower(match_text)) <> is_negated) THEN
               CASE measure_kind WHEN 'sessions' THEN 1 WHEN 'minutes' THEN duration_min
                    WHEN 'vigorous_minutes' THEN vigorous_intensity_minutes ELSE distance_m / 1000 END
           END AS amount
    FROM user_goals g
    LEFT JOIN activities a ON a.user_id = g.user_id AND start_time >= TIMESTAMP '2025-06-16'
    WHERE DATE '2025-06-20' BETWEEN starts_on AND coalesce(ends_on, DATE '2025-06-20')
      AND measure_kind IN ('sessions', 'minutes', 'vigorous_minutes', 'kilometers')
)
SELECT goal_id, user_id, coalesce(sum(amount), 0) AS progress, weekly_target,
       max(start_time) FILTER (amount > 0) AS last_recorded,
       round(progress / nullif(weekly_target, 0) + sign(progress * weekly_target) * 1e-9, 4) + 0 AS percentage
FROM pairs
GROUP BY goal_id, user_id, weekly_target
