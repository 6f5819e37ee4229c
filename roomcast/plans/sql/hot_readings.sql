SELECT reading_id, device_id, ts, temp_interior_c, nullif(devices.user_id, '') AS owner_id
FROM readings LEFT JOIN devices USING (device_id)
WHERE temp_interior_c > 35
