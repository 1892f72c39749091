-- with: newest_dump_entries, fitness_age_components
WITH kept AS (
    SELECT user_id, entry_date, (entry ->> 'fitnessAge')::DOUBLE AS age,
           (entry ->> 'achievableFitnessAge')::DOUBLE AS achievable, age - achievable AS gap
    FROM newest_dump_entries
    WHERE family = 'fitness_age' AND gap IS NOT NULL
), spans AS (
    SELECT user_id, max(entry_date) AS entry_date, min(entry_date) AS first_date, arg_min(gap, entry_date) AS first_gap
    FROM kept
    GROUP BY user_id
), focus AS (
    SELECT DISTINCT ON (user_id, entry_date) *
    FROM fitness_age_components
    WHERE priority IS NOT NULL
    ORDER BY priority, component
), latest AS (
    SELECT *, [round(x + sign(x) * 1e-9, 4) + 0 FOR x IN [gap, gap - first_gap, age - potential_age]] AS years
    FROM spans JOIN kept USING (user_id, entry_date) LEFT JOIN focus USING (user_id, entry_date)
)
SELECT user_id, entry_date, age AS fitness_age, achievable AS achievable_age, years[1] AS gap_years,
       first_date AS first_entry_date, years[2] AS gap_change, component AS focus_component,
       component_value AS focus_value, target_value AS focus_target, years[3] AS focus_gain_years
FROM latest
