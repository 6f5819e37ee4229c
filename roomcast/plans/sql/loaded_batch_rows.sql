SELECT object_path, device_id, ts, value, processed_at
FROM {{checked_batch_lines}}
QUALIFY count(error_type) OVER (PARTITION BY object_path) = 0
