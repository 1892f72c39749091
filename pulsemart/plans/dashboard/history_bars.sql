-- with: week_progress_history
WITH bars AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY week_start DESC)::INT AS row_no,
           [least(fraction::DECIMAL(30, 4) * 100, 100)::DOUBLE
            FOR fraction IN [cardio_pct, sauna_pct, flexibility_pct, strength_pct, total_completion_pct]] AS widths
    FROM week_progress_history
)
SELECT user_id, week_start, row_no, widths[1] AS cardio_width, widths[2] AS sauna_width, widths[3] AS flexibility_width,
       widths[4] AS strength_width, widths[5] AS total_width,
       if(row_no = 1, floor(total_completion_pct * 100 + 0.5 + 1e-9)::BIGINT || '%', NULL) AS headline_text,
       if(row_no = 1, total_completion_pct >= 1, NULL) AS headline_complete
FROM bars
