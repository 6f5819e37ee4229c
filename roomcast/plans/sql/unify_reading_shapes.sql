SELECT 'wide' AS source_shape, device_id, user_id, ts, temp_interior_c, temp_exterior_c,
    processed_at
FROM readings
UNION ALL
SELECT 'narrow', device_id, NULL, event_timestamp, temperature_celsius, NULL, NULL
FROM {{ingest_telemetry}}
UNION ALL
SELECT 'batch', device_id, NULL, ts, value, NULL, processed_at
FROM {{loaded_batch_rows}}
WHERE device_id IS NOT NULL AND ts IS NOT NULL
UNION ALL
SELECT 'nested', device_id, user_id, received_at, temp_interior_c, temp_exterior_c, NULL
FROM {{sensor_bodies}}
WHERE object_path IS NOT NULL AND error_type IS NULL
