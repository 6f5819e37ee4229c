WITH winners AS (
    SELECT * FROM {{normalize_payloads}}
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, payload_id DESC) = 1
)
SELECT device_id, w.user_id, w.firmware_version,
    strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S.%gZ') AS last_seen,
    temp_interior_c, temp_exterior_c, samples_averaged, uptime_s, wifi_rssi_dbm,
    userid, device_name, fcmtoken, fcm_token
FROM winners w LEFT JOIN devices USING (device_id)
UNION ALL
SELECT device_id, user_id, firmware_version, last_seen, last_telemetry.*, diagnostics.*,
    userid, device_name, fcmtoken, fcm_token
FROM devices ANTI JOIN winners USING (device_id)
