SELECT device_id, date_trunc('hour', ts) AS hour_ts, avg(temp_interior_c) AS temperature_in,
    avg(temp_c) AS temperature_out, avg(temp_c) AS weather_temp, avg(humidity) AS weather_humidity
FROM {{readings_with_weather}}
GROUP BY ALL
