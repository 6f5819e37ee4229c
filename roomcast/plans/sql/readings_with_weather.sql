SELECT reading_id, device_id, ts, temp_interior_c, location_name, fetched_at, temp_c, humidity
FROM readings LEFT JOIN weather_hours ON date_trunc('hour', ts) = forecast_hour
WHERE ts >= TIMESTAMPTZ '2025-03-12 15:00:00+00' - INTERVAL 90 DAY
