-- with: pressure_measurements
WITH judged AS (
    SELECT *, if(reading_id <> 0, [], ['id_missing']) || if(systolic BETWEEN 50 AND 300, [], ['systolic'])
              || if(diastolic BETWEEN 30 AND 200, [], ['diastolic'])
              || if(pulse < 30 OR pulse > 250, ['pulse'], []) AS reasons
    FROM pressure_measurements
)
SELECT call_id, reading_no, user_id, reading_id, systolic, diastolic, pulse, len(reasons) = 0 AS is_valid, reasons
FROM judged
