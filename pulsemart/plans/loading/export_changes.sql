-- with: judged_files, exported_days
WITH runs AS (
    SELECT user_id, min(exported_at) AS old_run, max(exported_at) AS new_run
    FROM judged_files
    WHERE file_name = 'daily_stats.csv' AND sound_age <= 2
    GROUP BY user_id
    HAVING count(*) = 2
), days AS (
    SELECT DISTINCT ON (user_id, sound_age, stat_date) user_id, sound_age, stat_date, cells[2:] AS cells
    FROM exported_days
    WHERE stat_date IS NOT NULL
    ORDER BY record_no DESC
), pairs AS (
    SELECT user_id, stat_date, earlier.cells AS was, later.cells AS now
    FROM (FROM days WHERE sound_age = 2) earlier
    FULL JOIN (FROM days WHERE sound_age = 1) later USING (user_id, stat_date)
)
SELECT user_id, stat_date, CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'revised' END
           AS change_kind,
       nullif(array_to_string([name FOR name, n IN ['VO2Max', 'BodyFat', 'RestingHeartRate', 'YouthBonus',
                                                    'AverageStress', 'SleepScore', 'TotalSteps']
                               IF was[n] <> now[n]], ','), '') AS changed_columns,
       old_run, new_run
FROM pairs JOIN runs USING (user_id)
WHERE was IS DISTINCT FROM now
