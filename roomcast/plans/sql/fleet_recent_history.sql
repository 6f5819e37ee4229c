SELECT device_id,
    row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, reading_id DESC)::INT AS row_no,
    user_id, ts, temp_interior_c, temp_exterior_c, samples_averaged, uptime_s, wifi_rssi_dbm,
    firmware_version, ingest_source
FROM readings
WHERE ts >= TIMESTAMPTZ '2025-03-12 15:00:00+00' - INTERVAL 24 HOUR
QUALIFY row_no <= 100
