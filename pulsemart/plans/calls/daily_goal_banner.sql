-- with: daily_answers
WITH days AS (
    SELECT user_id, calendar_date, coalesce((s.body ->> 'totalSteps')::BIGINT, 0) AS steps,
           coalesce((s.body ->> 'totalKilocalories')::BIGINT, 0) AS calories,
           trunc(nullif((h.body ->> 'valueInML')::DOUBLE, 0))::BIGINT AS hydration_ml,
           (h.body ->> 'goalInML')::BIGINT AS goal
    FROM daily_answers s LEFT JOIN (FROM daily_answers WHERE endpoint = 'hydration') h USING (user_id, calendar_date)
    WHERE s.endpoint = 'user_summary' AND len(json_keys(s.body)) > 0
)
SELECT user_id, calendar_date, steps, calories,
       CASE WHEN steps < 5000 THEN 'low' WHEN steps > 15000 THEN 'high' ELSE 'mid' END AS band, hydration_ml,
       if(goal > 0, floor(hydration_ml / goal * 100 + 0.5 + 1e-9), NULL)::BIGINT AS hydration_pct,
       if(goal > 0, NULL, round(hydration_ml / 240 + 1e-9, 1)) AS cups,
       concat_ws(' | ', format('{:,} steps', steps), calories || ' kcal',
                 format('{}ml water ({}% of goal)', hydration_ml, hydration_pct),
                 format('{}ml water ({:.1f} cups)', hydration_ml, cups)) AS banner
FROM days
