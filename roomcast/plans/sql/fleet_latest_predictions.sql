SELECT device_id, prediction_hour, predicted_temp_c, will_increase_6h, created_at
FROM prediction_runs
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY created_at DESC, prediction_hour) = 1
