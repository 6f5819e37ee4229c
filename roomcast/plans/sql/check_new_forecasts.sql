SELECT device_id, floor(t * 10 + 0.5) / 10 AS predicted_temp,
    floor((t + 1.5) * 10 + 0.5) / 10 AS feels_like,
    lower_bound, upper_bound, forecast_timestamp AS forecast_for, user_id, generated_at
FROM (
    SELECT *, predicted_temp AS t FROM {{unchecked_forecasts}}
    QUALIFY row_number() OVER (
        PARTITION BY device_id ORDER BY generated_at DESC, forecast_timestamp
    ) = 1
) JOIN devices USING (device_id)
WHERE isfinite(t) AND t >= 30 AND user_id <> ''
