SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY ts DESC, reading_id DESC)::INT AS row_no,
    device_id, user_id, ts, temp_interior_c, temp_exterior_c, samples_averaged, uptime_s,
    wifi_rssi_dbm,
    firmware_version, ingest_source
FROM api_requests JOIN readings ON device_id = target_id
WHERE route = 'history' AND caller_id IS NOT NULL
    AND ts BETWEEN requested_at - to_hours(least(coalesce(hours_param, 24), 168)) AND requested_at
QUALIFY row_no <= least(coalesce(limit_param, 100), 2880)
