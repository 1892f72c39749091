-- with: newest_dump_entries
WITH days AS (
    SELECT user_id, entry_date, (entry ->> 'chronologicalAge')::BIGINT AS chronological_age,
           (entry ->> 'fitnessAge')::DOUBLE AS fitness_age, chronological_age - fitness_age AS youth_bonus,
           TRY_CAST(entry ->> 'lastUpdated' AS TIMESTAMP) AS last_updated
    FROM newest_dump_entries
    WHERE family = 'fitness_age'
), snapshots AS (
    SELECT user_id, last_updated,
           lag(last(fitness_age ORDER BY entry_date)) OVER (PARTITION BY user_id ORDER BY last_updated)
               AS previous_fitness_age
    FROM days
    WHERE last_updated IS NOT NULL
    GROUP BY user_id, last_updated
)
SELECT days.*, previous_fitness_age
FROM days LEFT JOIN snapshots USING (user_id, last_updated)
