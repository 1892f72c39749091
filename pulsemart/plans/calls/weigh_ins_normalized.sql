-- with: weigh_in_entries, daily_answers
WITH picked AS (
    SELECT *, [[f FOR f IN fields
                IF if(json_type(f) = 'VARCHAR', json_extract_string(f, '$') <> '', TRY_CAST(f AS DOUBLE) <> 0)][1]
               FOR fields IN [json_extract(entry, ['samplePk', 'id', 'weightPk', 'pk', 'weightId', 'uuid']),
                              json_extract(entry, ['timestampGMT', 'timestamp', 'date'])]] AS filled
    FROM weigh_in_entries SEMI JOIN daily_answers USING (call_id)
)
SELECT user_id, calendar_date, entry_no, filled[1] ->> '$' AS weigh_in_id,
       if(given_weight > 1000, round(given_weight / 1000 + 1e-9, 1), given_weight) AS weight,
       coalesce(entry ->> 'unitKey', 'kg') AS unit,
       coalesce(TRY_CAST(entry ->> 'calendarDate' AS DATE), calendar_date) AS weighed_on,
       coalesce(strftime(if(json_type(filled[2]) = 'VARCHAR',
                            try_strptime((filled[2] ->> '$')[:19], ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S']),
                            epoch_ms(TRY_CAST(filled[2] AS BIGINT))), '%H:%M:%S'), 'Unknown time') AS time_text
FROM picked
