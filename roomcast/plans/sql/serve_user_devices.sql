SELECT request_id, device_id, user_id, device_name, firmware_version, last_seen,
    last_telemetry.temp_interior_c,
    least(count(*) OVER (PARTITION BY request_id), 100) AS device_count
FROM {{permitted_requests}} JOIN devices ON user_id = target_id
WHERE route = 'devices'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY device_id) <= 100
