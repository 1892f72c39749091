-- The mix of sports of the accounts with at least ten activities.
SELECT user_id, avg(contains(kind, 'running')::INT) AS run_share,
       avg(regexp_matches(kind, 'biking|cycling')::INT) AS ride_share,
       avg(contains(kind, 'training')::INT) AS strength_share,
       avg(regexp_matches(kind, 'pilates|yoga')::INT) AS studio_share,
       avg(regexp_matches(kind, 'walking|hiking')::INT) AS walk_share
FROM (SELECT DISTINCT activity_id, user_id, coalesce(lower(activity_type), '') AS kind FROM activities)
GROUP BY user_id
HAVING count(*) >= 10
