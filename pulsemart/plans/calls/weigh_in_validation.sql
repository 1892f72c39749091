-- with: weigh_in_entries
WITH entries AS (
    SELECT call_id, entry_no, user_id, if(given_weight > 1000, given_weight / 1000, given_weight) AS weight,
           coalesce(nullif(lower(regexp_replace(entry ->> 'unitKey', '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ''), 'kg')
               AS unit
    FROM weigh_in_entries
), judged AS (
    SELECT *, if(weight IS NULL, ['weight_missing'], []) || if(weight < 30 OR weight > 300, ['weight_out_of_range'], [])
              || if(unit IN ('kg', 'lbs'), [], ['unit_unknown']) AS reasons
    FROM entries
)
SELECT * EXCLUDE (reasons), len(reasons) = 0 AS is_valid, reasons
FROM judged
