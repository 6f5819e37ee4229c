SELECT ts::DATE AS event_date, count(*) AS rows_before,
    count(*) FILTER (NOT starts_with(device_id, 'device-')) AS rows_after,
    count(DISTINCT device_id) FILTER (NOT starts_with(device_id, 'device-')) AS devices_after
FROM readings
GROUP BY ALL
