SELECT device_id, user_id, ts, temp_interior_c, temp_exterior_c, samples_averaged, uptime_s,
    wifi_rssi_dbm, firmware_version, TIMESTAMPTZ '2025-03-12 15:00:00+00' AS updated_at
FROM readings
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, reading_id DESC) = 1
