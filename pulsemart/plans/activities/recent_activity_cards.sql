-- with: listed_activities
SELECT user_id, place::INT AS card_no, activity_id,
       coalesce(activity_name, 'Unknown Activity') || ' (' || coalesce(activity_type, 'Unknown') || ')' AS title,
       coalesce(strftime(start_time, '%Y-%m-%d'), 'Unknown') AS date_text,
       round(coalesce(duration_min, 0) + 1e-9, 1) AS duration_min,
       round(coalesce(distance_m, 0) / 1000 + 1e-9, 2) AS distance_km,
       coalesce(calories, 0) AS calories, coalesce(average_hr, 0) AS average_hr
FROM listed_activities
WHERE place <= 5
