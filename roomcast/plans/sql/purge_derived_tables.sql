SELECT table_name, count(*) AS rows_before,
    count(*) FILTER (NOT starts_with(device_id, 'device-')) AS rows_after
FROM (
    SELECT 'latest_state' AS table_name, device_id FROM readings GROUP BY device_id
    UNION ALL
    SELECT 'hourly_enriched', device_id FROM {{hourly_enriched}}
    UNION ALL
    SELECT 'unique_readings', device_id FROM readings GROUP BY device_id, ts
)
GROUP BY table_name
