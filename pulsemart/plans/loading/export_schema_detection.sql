-- with: detected_columns
SELECT * EXCLUDE (exported_at, sound_age)
FROM detected_columns
WHERE sound_age = 1
