SELECT device_id, forecast_timestamp,
    round(exact::VARCHAR::DECIMAL(30, 18), 2)::DOUBLE AS predicted_temp
FROM (
    SELECT DISTINCT device_id, forecast_timestamp, predicted_temp AS exact
    FROM forecast_runs
    WHERE generated_at = (SELECT max(generated_at) FROM forecast_runs) AND isfinite(predicted_temp)
    ORDER BY exact DESC, device_id, forecast_timestamp
    LIMIT 5
)
