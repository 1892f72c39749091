-- The activities that the refresh loads.
-- with: exported_activities
SELECT *, exported_at AS synced_at FROM exported_activities WHERE loadable_age = 1
