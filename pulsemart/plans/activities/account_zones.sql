-- Each account's time zone if it is an IANA name. The zone library also knows abbreviations that are not.
SELECT user_id, name AS zone_name
FROM accounts
LEFT JOIN pg_timezone_names() ON name = time_zone AND name NOT LIKE 'SystemV/%'
    AND (length(name) <> 3
         OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET'))
