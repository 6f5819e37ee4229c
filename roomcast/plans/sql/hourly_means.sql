SELECT device_id, date_trunc('hour', ts) AS hour_ts, avg(temp_interior_c) AS temperature_in
FROM readings
WHERE temp_interior_c IS NOT NULL
GROUP BY ALL
