-- with: week_progress
SELECT user_id, goal_name, goal_name || ':' AS title,
       concat_ws(' ', floor(progress + 0.5 + 1e-9)::BIGINT, '/', target,
                 if(regexp_matches(goal_name, 'Cardio|Sauna|Minutes'), 'minutes', 'sessions')) AS units_text,
       least(p, 100)::DOUBLE AS bar_width, p >= 100 AS is_complete,
       if(p > 100, least(p - 100, 100), NULL)::DOUBLE AS overflow_width,
       coalesce(strftime(last_recorded, 'Last: %Y-%m-%dT%H:%M:%S'), 'No records yet') AS footer
FROM (SELECT *, percentage::DECIMAL(30, 4) * 100 AS p FROM week_progress)
