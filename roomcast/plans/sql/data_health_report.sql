SELECT count(*) AS reading_rows, count(DISTINCT device_id) AS reporting_devices,
    count(DISTINCT device_id) FILTER (starts_with(device_id, 'device-sim-')) AS simulated_devices,
    (SELECT count(*) FROM devices) AS registered_devices,
    (
        SELECT count(error_type) FROM {{checked_payloads}}
        WHERE received_at >= TIMESTAMPTZ '2025-03-12 15:00:00+00' - INTERVAL 1 HOUR
    ) AS errors_last_hour
FROM readings
