WITH inside AS (
    SELECT device_id, date_trunc('hour', event_timestamp) AS hour_ts, count(*) AS reading_count,
        avg(temperature_celsius) AS temperature_in
    FROM {{ingest_telemetry}}
    GROUP BY ALL
), outside AS (
    SELECT forecast_hour AS hour_ts, avg(temp_c) AS weather_temp, avg(humidity) AS weather_humidity
    FROM {{unify_weather_shapes}}
    WHERE source_shape <> 'stored'
    GROUP BY ALL
)
SELECT * FROM inside LEFT JOIN outside USING (hour_ts)
