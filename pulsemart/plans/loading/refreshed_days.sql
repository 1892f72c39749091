-- The daily rows that the refresh loads.
-- with: exported_days
FROM exported_days WHERE loadable_age = 1
