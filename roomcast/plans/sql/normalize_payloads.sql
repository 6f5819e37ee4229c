SELECT payload_id, device_id, user_id, received_at AS ts, temp_interior_c, temp_exterior_c,
    samples_averaged, uptime_s, wifi_rssi_dbm, firmware_version
FROM {{checked_payloads}}
WHERE error_type IS NULL
