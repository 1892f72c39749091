-- with: exported_days
SELECT * EXCLUDE (cells, sound_age, loadable_age),
       (len([c FOR c IN cells IF c <> '']) - (stat_date IS NOT NULL)::INT
        - list_count([vo2_max, body_fat, resting_heart_rate, youth_bonus, average_stress, sleep_score, total_steps])
       )::INT AS unreadable_cells
FROM exported_days
WHERE sound_age = 1
