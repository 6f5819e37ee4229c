SELECT reading_id, device_id, ts, temp_interior_c,
    hour(ts)::INT AS hour_of_day, (dayofweek(ts) + 1)::INT AS day_of_week,
    temp_c AS real_outdoor_temp, humidity, temp_exterior_c AS estimated_outdoor_temp
FROM readings JOIN weather_hours ON date_trunc('hour', ts) = date_trunc('hour', forecast_hour)
WHERE ts >= TIMESTAMPTZ '2025-03-12 15:00:00+00' - INTERVAL 30 DAY AND temp_interior_c IS NOT NULL
