SELECT request_id, target_id AS device_id, verdict, user_id, firmware_version, last_seen,
    last_telemetry.*, diagnostics.*
FROM {{authorize_requests}} LEFT JOIN devices ON device_id = target_id AND verdict = 'ok'
WHERE route = 'latest'
