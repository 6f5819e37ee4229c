SELECT ceil((epoch(forecast_timestamp) - epoch(generated_at)) / 3600)::BIGINT AS lead_hours,
    count(*) AS forecast_count, avg(predicted_temp - temperature_in) AS bias,
    avg(abs(predicted_temp - temperature_in)) AS mae,
    sqrt(avg((predicted_temp - temperature_in) ** 2)) AS rmse,
    avg((temperature_in BETWEEN lower_bound AND upper_bound)::INT)
        FILTER (isfinite(lower_bound) AND isfinite(upper_bound)) AS coverage
FROM (SELECT DISTINCT * FROM forecast_runs) f
JOIN {{hourly_means}} a ON a.device_id = f.device_id AND hour_ts = forecast_timestamp
WHERE isfinite(predicted_temp) AND forecast_timestamp > generated_at
GROUP BY ALL
