WITH futures AS (
    SELECT *, lead(temp_interior_c, 6) OVER (PARTITION BY device_id ORDER BY ts, reading_id)
        AS future
    FROM readings
    WHERE ts >= TIMESTAMPTZ '2025-03-12 15:00:00+00' - INTERVAL 30 DAY
)
SELECT reading_id, device_id, ts,
    coalesce(future - temp_interior_c > 0.5, false) AS will_increase_6h,
    hour(ts)::INT AS hour_of_day, (dayofweek(ts) + 1)::INT AS day_of_week,
    temp_c AS real_outdoor_temp, humidity, temp_exterior_c AS estimated_outdoor_temp
FROM futures JOIN weather_hours ON date_trunc('hour', ts) = date_trunc('hour', forecast_hour)
WHERE future IS NOT NULL
