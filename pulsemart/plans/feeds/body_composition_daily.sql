-- with: newest_dump_entries
WITH samples AS (
    SELECT user_id, entry_date, unnest(list_append(json_extract(entry, '$.dateWeightList[*]'), NULL)) AS reading
    FROM newest_dump_entries
    WHERE family = 'body_comp'
)
SELECT user_id, entry_date, count(*) FILTER (json_type(reading) = 'OBJECT')::INT AS sample_count,
       avg((reading ->> 'weight')::DOUBLE) AS avg_weight_g, avg((reading ->> 'bmi')::DOUBLE) AS avg_bmi,
       avg((reading ->> 'bodyFat')::DOUBLE) AS avg_body_fat, avg((reading ->> 'bodyWater')::DOUBLE) AS avg_body_water,
       avg((reading ->> 'boneMass')::DOUBLE) AS avg_bone_mass_g,
       avg((reading ->> 'muscleMass')::DOUBLE) AS avg_muscle_mass_g,
       epoch_ms(max((reading ->> 'timestampGMT')::BIGINT)) AS last_sample_at
FROM samples
GROUP BY ALL
