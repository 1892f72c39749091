-- DuckDB takes the later reading of a repeated time. Where the offset of the day before also fits, that one counts.
-- with: account_zones
WITH readings AS (
    SELECT DISTINCT activity_id, user_id, start_time, synced_at, zone_name,
           timezone('UTC', timezone(zone_name, start_time)) AS plain,
           timezone('UTC', timezone(zone_name, start_time - INTERVAL 1 DAY)) + INTERVAL 1 DAY AS by_old_offset
    FROM activities LEFT JOIN account_zones USING (user_id)
)
SELECT activity_id, user_id,
       if(timezone(zone_name, timezone('UTC', by_old_offset)) = start_time, by_old_offset, plain) AS start_utc,
       trunc(epoch(start_time - start_utc) / 60)::INT AS utc_offset_minutes,
       trunc(epoch(synced_at - start_utc))::BIGINT AS sync_delay_seconds
FROM readings
