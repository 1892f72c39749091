-- with: page_versions
SELECT activity_id, user_id, start_time, activity_name, activity_type,
       coalesce(item ->> '$.activityType.parentTypeId', item ->> '$.activityType.typeId')::BIGINT AS parent_type_id,
       duration_min, (item ->> 'distance')::DOUBLE AS distance_m, (item ->> 'calories')::DOUBLE AS calories,
       (item ->> 'averageHR')::DOUBLE AS average_hr, vigorous_intensity_minutes,
       (item ->> 'moderateIntensityMinutes')::BIGINT AS moderate_intensity_minutes,
       coalesce(json_array_length(item, '$.summarizedExerciseSets'), 0)::INT AS exercise_count, fetched_at
FROM page_versions
WHERE age = 1
