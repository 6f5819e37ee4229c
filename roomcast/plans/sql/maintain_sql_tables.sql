WITH remaining AS (
    SELECT * FROM (
        SELECT device_id, ts, temp_interior_c, false AS is_payload, reading_id AS id FROM readings
        UNION ALL
        SELECT device_id, event_timestamp, temperature_celsius, true, payload_id
        FROM {{ingest_telemetry}}
    )
    WHERE NOT starts_with(device_id, 'device-') AND ts::DATE >= DATE '2024-03-12'
), contents(table_name, ts, device_id, temp_c) AS (
    SELECT 'raw_telemetry', ts, device_id, temp_interior_c FROM remaining
    UNION ALL
    SELECT 'latest_per_device', ts, device_id, temp_interior_c FROM remaining
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY (ts, is_payload, id) DESC) = 1
    UNION ALL
    SELECT 'errors', received_at, NULL, NULL FROM {{payload_dead_letters}}
    UNION ALL
    SELECT 'weather_forecast', forecast_hour, NULL, temp_c FROM weather_hours
    UNION ALL
    SELECT 'temperature_predictions', created_at, device_id, predicted_temp_c FROM prediction_runs
)
SELECT table_name, ts::DATE AS event_date, count(*) AS row_count,
    CASE WHEN table_name NOT IN ('errors', 'weather_forecast') THEN count(DISTINCT device_id) END
        AS device_count,
    avg(temp_c) AS mean_temp_c
FROM contents
GROUP BY table_name, event_date
