-- The held-out weeks in which the Cardio goal was still open on Wednesday night, with their outcome.
-- with: goal_contributions
SELECT user_id, week_start, sum(amount) FILTER (isodow(start_time) <= 3)::BIGINT AS minutes_so_far,
       sum(amount) >= 90 AS reached
FROM (SELECT DISTINCT * FROM goal_contributions WHERE goal_name = 'Cardio')
WHERE week_start BETWEEN DATE '2025-05-05' AND DATE '2025-06-09'
GROUP BY user_id, week_start
HAVING minutes_so_far < 90
