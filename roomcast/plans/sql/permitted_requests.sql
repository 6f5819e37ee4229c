SELECT * FROM api_requests
WHERE request_id IN (SELECT request_id FROM {{authorize_requests}} WHERE verdict = 'ok')
