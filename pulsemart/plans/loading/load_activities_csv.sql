-- with: exported_activities
SELECT * EXCLUDE (sound_age, loadable_age)
FROM exported_activities
WHERE sound_age = 1
