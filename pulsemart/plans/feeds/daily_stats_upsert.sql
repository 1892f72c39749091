-- with: daily_field_offers
WITH store AS (
    SELECT DISTINCT * FROM daily_stats
), counting AS (
    SELECT DISTINCT ON (user_id, stat_date, field) user_id, stat_date, field, offered, called_at
    FROM daily_field_offers LEFT JOIN store USING (user_id, stat_date)
    WHERE offered IS NOT NULL AND (synced_at IS NULL OR called_at > synced_at)
    ORDER BY called_at DESC, call_id DESC
), news AS (
    SELECT user_id, stat_date, map_from_entries(list((field, offered))) AS fields, max(called_at) AS called_at
    FROM counting
    GROUP BY ALL
), merged AS (
    SELECT user_id, stat_date, synced_at AS stored_at, called_at,
           [vo2_max, resting_heart_rate, average_stress, sleep_score, total_steps]::DOUBLE[] AS held,
           [coalesce(fields['vo2_max'], vo2_max), coalesce(fields['resting_heart_rate'], resting_heart_rate),
            coalesce(fields['average_stress'], average_stress), coalesce(fields['sleep_score'], sleep_score),
            coalesce(fields['total_steps'], total_steps)] AS kept
    FROM store FULL JOIN news USING (user_id, stat_date)
)
SELECT user_id, stat_date, kept[1] AS vo2_max, kept[2]::BIGINT AS resting_heart_rate, kept[3]::BIGINT AS average_stress,
       kept[4]::BIGINT AS sleep_score, kept[5]::BIGINT AS total_steps, coalesce(called_at, stored_at) AS synced_at,
       CASE WHEN stored_at IS NULL THEN 'inserted' WHEN kept IS DISTINCT FROM held THEN 'updated' ELSE 'unchanged' END
           AS outcome
FROM merged
