-- Every account with each of the four weekly goals.
SELECT *, unnest(['Cardio', 'Sauna', 'Flexibility', 'Strength']) AS goal_name, unnest([90, 60, 3, 3])::BIGINT AS target
FROM accounts
