SELECT * FROM {{serve_device_history}} SEMI JOIN {{permitted_requests}} USING (request_id)
