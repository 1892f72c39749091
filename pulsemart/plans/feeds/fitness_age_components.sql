-- with: newest_dump_entries
SELECT user_id, entry_date, key AS component, (value ->> 'value')::DOUBLE AS component_value,
       (value ->> 'targetValue')::DOUBLE AS target_value, (value ->> 'potentialAge')::DOUBLE AS potential_age,
       (value ->> 'priority')::BIGINT AS priority, (value ->> 'stale')::BOOLEAN AS is_stale,
       TRY_CAST(value ->> 'lastMeasurementDate' AS DATE) AS measured_on,
       (entry_date - measured_on)::INT AS days_since_measured
FROM newest_dump_entries, json_each(entry, '$.components')
WHERE family = 'fitness_age' AND type <> 'NULL'
