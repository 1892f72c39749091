SELECT goal_id, user_id, goal_name,
       CASE WHEN starts_on > DATE '2025-06-20' THEN 'future'
            WHEN ends_on < DATE '2025-06-20' THEN 'past' ELSE 'active' END AS status,
       row_number() OVER (PARTITION BY user_id, status ORDER BY starts_on DESC, goal_id)::INT AS list_no,
       if(status = 'active', ends_on - DATE '2025-06-20', NULL)::INT AS days_left
FROM user_goals
