SELECT device_id, floor(t * 10 + 0.5) / 10 AS predicted_temp,
    floor(CASE WHEN t > 28 THEN t + 1.5 ELSE t END * 10 + 0.5) / 10 AS feels_like,
    forecast_timestamp AS forecast_for
FROM (SELECT *, predicted_temp AS t FROM {{fresh_forecasts}})
WHERE isfinite(t) AND t >= 28
QUALIFY row_number() OVER (
    PARTITION BY device_id ORDER BY forecast_timestamp, generated_at DESC
) = 1
