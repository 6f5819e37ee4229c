SELECT request_id, target_id AS device_id, prediction_hour, predicted_temp_c, will_increase_6h,
    created_at
FROM {{permitted_requests}}
LEFT JOIN prediction_runs p ON p.device_id = target_id AND created_at <= requested_at
WHERE route = 'prediction_latest'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY created_at DESC, prediction_hour) = 1
