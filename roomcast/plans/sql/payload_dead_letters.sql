SELECT payload_id, body AS raw_payload, error_type,
    CASE error_type
        WHEN 'malformed_json' THEN 'The text is not exactly one JSON object.'
        WHEN 'missing_device_id' THEN 'Neither device_id nor hardware.device_id names a device.'
        ELSE 'Neither value nor telemetry.temp_interior_c is a finite number.'
    END AS error_message,
    NULL::VARCHAR AS file_source, received_at
FROM {{checked_payloads}}
WHERE error_type IS NOT NULL
