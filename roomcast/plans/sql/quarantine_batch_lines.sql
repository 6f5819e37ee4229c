SELECT object_path AS file_source, line AS raw_payload, error_type, landed_at AS received_at
FROM {{checked_batch_lines}}
WHERE error_type IS NOT NULL
