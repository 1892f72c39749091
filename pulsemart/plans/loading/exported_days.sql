-- The records of every sound daily export, as text in cells and as typed values.
-- with: csv_records, judged_files
WITH picked AS (
    SELECT user_id, record_no, exported_at, sound_age, loadable_age,
           [coalesce(fields[list_position(r.header, name)], '') FOR name IN
            ['Date', 'VO2Max', 'BodyFat', 'RestingHeartRate', 'YouthBonus', 'AverageStress', 'SleepScore',
             'TotalSteps']] AS cells
    FROM csv_records r JOIN judged_files USING (user_id, exported_at, file_name)
    WHERE file_name = 'daily_stats.csv' AND reason IS NULL AND record_no > 0
), parsed AS (
    SELECT *, [TRY_CAST(regexp_extract(c, '^[+-]?\d+$') AS BIGINT) FOR c IN cells] AS whole,
           [TRY_CAST(regexp_extract(c, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) FOR c IN cells] AS real
    FROM picked
)
SELECT user_id, record_no, exported_at, TRY_CAST(regexp_extract(cells[1], '^\d{4}-\d\d-\d\d$') AS DATE) AS stat_date,
       real[2] AS vo2_max, real[3] AS body_fat, whole[4] AS resting_heart_rate, real[5] AS youth_bonus,
       whole[6] AS average_stress, whole[7] AS sleep_score, whole[8] AS total_steps, cells, sound_age, loadable_age
FROM parsed
