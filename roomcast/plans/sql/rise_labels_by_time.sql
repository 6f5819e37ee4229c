WITH series AS {{hourly_series}}
SELECT a.*, b.temperature_in AS future_temp,
    b.temperature_in - a.temperature_in > 0.5 AS will_increase_6h
FROM series a JOIN series b ON a.device_id = b.device_id AND b.hour_ts = a.hour_ts + INTERVAL 6 HOUR
