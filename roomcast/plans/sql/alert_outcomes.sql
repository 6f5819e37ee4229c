SELECT a.device_id, count(*) AS alert_count, count(temperature_in) AS checked_count,
    count(*) FILTER (temperature_in >= 28) AS confirmed_count,
    avg(abs(predicted_temp - temperature_in)) AS mae
FROM (SELECT DISTINCT * FROM {{valid_alerts}}) a
LEFT JOIN {{hourly_means}} h ON h.device_id = a.device_id AND hour_ts = date_trunc('hour', due)
GROUP BY a.device_id
