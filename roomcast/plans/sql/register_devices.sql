WITH winners AS (
    SELECT * FROM device_updates
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT device_id, w.device_name, w.user_id, w.fcmtoken, w.fcm_token, w.updated_at, userid,
    firmware_version, last_seen, last_telemetry.temp_interior_c AS last_temp_interior_c,
    CASE WHEN d.device_id IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action
FROM winners w LEFT JOIN devices d USING (device_id)
UNION ALL
SELECT device_id, device_name, user_id, fcmtoken, fcm_token, updated_at, userid,
    firmware_version, last_seen, last_telemetry.temp_interior_c, 'kept'
FROM devices ANTI JOIN winners USING (device_id)
