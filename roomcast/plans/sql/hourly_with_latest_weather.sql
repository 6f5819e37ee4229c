SELECT device_id, date_trunc('hour', ts) AS hour_ts, avg(temp_interior_c) AS temperature_in,
    avg(temp_c) AS temperature_out, avg(temp_c) AS weather_temp, avg(humidity) AS weather_humidity
FROM readings LEFT JOIN {{latest_weather_per_hour}} ON date_trunc('hour', ts) = forecast_hour
WHERE ts >= TIMESTAMPTZ '2025-03-12 15:00:00+00' - INTERVAL 90 DAY
GROUP BY ALL
