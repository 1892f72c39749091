-- Every daily row once per KPI metric, null values and copies included.
SELECT user_id, stat_date,
       unnest(['VO2 Max', 'Body Fat %', 'Resting Heart Rate', 'Youth Bonus', 'Stress', 'Sleep Score']) AS metric,
       unnest([vo2_max, body_fat, resting_heart_rate, youth_bonus, average_stress, sleep_score]::DOUBLE[])
           AS metric_value
FROM daily_stats
