-- with: refreshed_accounts as accounts, refreshed_days as daily_stats, refreshed_activities as activities
-- with: kpi_cards, goal_cards, history_bars
SELECT user_id, 'kpis' AS tab, row_number() OVER (PARTITION BY user_id ORDER BY metric, view_name)::INT AS item_no,
       display_name AS title, view_name, value_text, diff_text AS note_text, status, NULL::DOUBLE AS bar_width
FROM kpi_cards
UNION ALL
SELECT user_id, 'week', row_number() OVER (PARTITION BY user_id ORDER BY goal_name)::INT,
       title, NULL, units_text, footer, NULL, bar_width
FROM goal_cards
UNION ALL
SELECT user_id, 'history', row_no, week_start::VARCHAR, NULL, headline_text, NULL, NULL, total_width
FROM history_bars
