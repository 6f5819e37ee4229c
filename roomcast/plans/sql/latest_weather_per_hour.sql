SELECT location_name, forecast_hour, temp_c, humidity, condition_text, fetched_at,
    count(DISTINCT fetched_at) OVER (PARTITION BY location_name, forecast_hour) AS versions
FROM weather_hours
QUALIFY row_number() OVER (PARTITION BY location_name, forecast_hour ORDER BY fetched_at DESC) = 1
