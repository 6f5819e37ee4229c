SELECT payload_id, device_id, temp_interior_c AS temperature_celsius, ts AS event_timestamp
FROM {{normalize_payloads}}
