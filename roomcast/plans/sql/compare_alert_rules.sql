SELECT device_id, threshold,
    first(hot ORDER BY generated_at DESC, forecast_timestamp) AS nearest_alerts,
    bool_or(hot) AS breach_alerts, min(forecast_timestamp) FILTER (hot) AS first_breach_at
FROM (
    SELECT *, coalesce(isfinite(predicted_temp) AND predicted_temp >= threshold, false) AS hot
    FROM (SELECT *, unnest([28, 30]) AS threshold FROM {{fresh_forecasts}})
)
GROUP BY device_id, threshold
