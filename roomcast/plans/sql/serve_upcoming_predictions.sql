SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY prediction_hour, created_at DESC)::INT
        AS row_no,
    device_id, prediction_hour, predicted_temp_c, will_increase_6h, created_at
FROM {{permitted_requests}} JOIN prediction_runs ON device_id = target_id
WHERE route = 'prediction_today' AND created_at <= requested_at
    AND prediction_hour BETWEEN requested_at AND requested_at + INTERVAL 24 HOUR
QUALIFY row_no <= 24
