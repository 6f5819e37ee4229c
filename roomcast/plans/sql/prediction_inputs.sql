WITH hours AS (
    SELECT * FROM weather_hours
    WHERE forecast_hour > TIMESTAMPTZ '2025-03-12 15:00:00+00'
        AND forecast_hour <= TIMESTAMPTZ '2025-03-12 15:00:00+00' + INTERVAL 24 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY forecast_hour ORDER BY fetched_at DESC, location_name
    ) = 1
)
SELECT forecast_hour AS prediction_hour,
    unnest((SELECT list(device_id) FROM {{active_devices}})) AS device_id,
    hour(forecast_hour)::INT AS hour_of_day, (dayofweek(forecast_hour) + 1)::INT AS day_of_week,
    temp_c AS real_outdoor_temp, humidity, temp_c AS estimated_outdoor_temp
FROM hours
