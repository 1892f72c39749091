-- with: daily_field_offers, body_composition_daily, fitness_age_history
WITH chosen AS (
    (SELECT DISTINCT ON (user_id, stat_date, field) user_id, stat_date, field, offered
     FROM daily_field_offers
     ORDER BY called_at DESC, call_id DESC)
    UNION ALL
    SELECT user_id, entry_date, 'body_fat', avg_body_fat FROM body_composition_daily
    UNION ALL
    SELECT user_id, entry_date, 'youth_bonus', youth_bonus FROM fitness_age_history
)
SELECT user_id, stat_date, max(offered) FILTER (field = 'vo2_max') AS vo2_max,
       max(offered) FILTER (field = 'body_fat') AS body_fat,
       max(offered) FILTER (field = 'resting_heart_rate')::BIGINT AS resting_heart_rate,
       max(offered) FILTER (field = 'youth_bonus') AS youth_bonus,
       max(offered) FILTER (field = 'average_stress')::BIGINT AS average_stress,
       max(offered) FILTER (field = 'sleep_score')::BIGINT AS sleep_score,
       max(offered) FILTER (field = 'total_steps')::BIGINT AS total_steps
FROM chosen
WHERE offered IS NOT NULL
GROUP BY ALL
