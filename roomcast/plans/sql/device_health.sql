SELECT device_id, count(*) AS reading_count, max(ts) AS last_ts,
    count(*) FILTER (uptime_s < previous) AS restarts, avg(wifi_rssi_dbm) AS mean_rssi_dbm,
    last(firmware_version ORDER BY ts, reading_id) FILTER (firmware_version IS NOT NULL)
        AS firmware_version
FROM (
    SELECT *, lag(uptime_s IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY ts, reading_id)
        AS previous
    FROM (SELECT DISTINCT * FROM readings)
    WHERE ts >= TIMESTAMPTZ '2025-03-12 15:00:00+00' - INTERVAL 7 DAY
)
GROUP BY device_id
