WITH cases AS (
    SELECT device_id, max(temperature_in) AS actual,
        coalesce(max(predicted_temp) FILTER (isfinite(predicted_temp)), '-inf') AS predicted
    FROM forecast_runs JOIN {{hourly_means}} USING (device_id)
    WHERE forecast_timestamp = hour_ts
        AND hour_ts BETWEEN generated_at AND generated_at + INTERVAL 6 HOUR
    GROUP BY device_id, generated_at
), tried AS (
    SELECT heat_level, (step / 2)::DOUBLE AS threshold, device_id,
        actual >= heat_level AS hot, predicted >= step / 2 AS alerted
    FROM (VALUES (28), (32)) levels(heat_level) JOIN range(52, 69) steps(step) ON true
    LEFT JOIN cases ON true
)
SELECT heat_level, threshold,
    count(*) FILTER (hot AND alerted) AS hits,
    count(*) FILTER (hot AND NOT alerted) AS misses,
    count(*) FILTER (alerted AND NOT hot) AS false_alarms,
    count(*) FILTER (NOT hot AND NOT alerted) AS quiet_cases,
    count(DISTINCT device_id) FILTER (hot AND NOT alerted) AS missed_devices,
    hits / nullif(hits + misses, 0) AS hit_rate,
    false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_share
FROM tried
GROUP BY heat_level, threshold
