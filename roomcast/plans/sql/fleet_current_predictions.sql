SELECT device_id, prediction_hour, predicted_temp_c, will_increase_6h, created_at
FROM (
    SELECT * FROM prediction_runs
    WHERE prediction_hour >= TIMESTAMPTZ '2025-03-11 15:00:00+00'
        AND prediction_hour <= TIMESTAMPTZ '2025-03-11 15:00:00+00' + INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY device_id, prediction_hour ORDER BY created_at DESC) = 1
)
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY prediction_hour) <= 24
