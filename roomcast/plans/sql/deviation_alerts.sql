SELECT device_id, forecast_timestamp AS forecast_for, predicted_temp,
    last_telemetry.temp_interior_c AS last_temp_c, predicted_temp - last_temp_c AS deviation
FROM (
    SELECT * FROM forecast_runs
    WHERE forecast_timestamp >= TIMESTAMPTZ '2025-03-11 15:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY device_id ORDER BY generated_at DESC, forecast_timestamp
    ) = 1
) JOIN devices USING (device_id)
WHERE isfinite(predicted_temp) AND abs(deviation) > 3
