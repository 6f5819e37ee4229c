SELECT request_id, route, caller_id, target_id,
    CASE
        WHEN caller_id IS NULL THEN 'unauthorized'
        WHEN route = 'devices' THEN if(caller_id IN (target_id, 'api-key-user'), 'ok', 'forbidden')
        WHEN device_id IS NULL THEN 'not_found'
        WHEN caller_id = user_id OR caller_id = 'api-key-user' THEN 'ok'
        ELSE 'forbidden'
    END AS verdict
FROM api_requests LEFT JOIN devices ON device_id = target_id
