WITH written(job, table_name, ts, device_id) AS (
    SELECT if(source_shape = 'narrow', 'payloads', 'files'), 'raw_telemetry', ts, device_id
    FROM {{unify_reading_shapes}}
    WHERE source_shape <> 'wide'
    UNION ALL
    SELECT if(object_path IS NULL, 'payloads', 'files'), 'errors', received_at, NULL
    FROM {{sensor_bodies}}
    WHERE error_type IS NOT NULL
    UNION ALL
    SELECT 'files', 'errors', landed_at, NULL
    FROM {{checked_batch_lines}}
    QUALIFY error_type IS NOT NULL OR (device_id IS NULL OR ts IS NULL)
        AND count(error_type) OVER (PARTITION BY object_path) = 0
    UNION ALL
    SELECT 'files', 'batch_readings', landed_at, NULL
    FROM {{loaded_batch_rows}} JOIN upload_files USING (object_path)
    UNION ALL
    SELECT 'files', 'file_loads', landed_at, NULL FROM upload_files
    UNION ALL
    SELECT 'weather', 'weather_forecast', forecast_hour, NULL FROM {{ingest_daily_weather}}
    UNION ALL
    SELECT 'weather', 'list_weather', forecast_hour, NULL FROM {{ingest_list_weather}}
)
SELECT job, table_name, count(DISTINCT ts::DATE) AS days_written, count(*) AS rows_written,
    count(*) FILTER (
        table_name <> 'raw_telemetry'
        OR NOT starts_with(device_id, 'device-') AND ts::DATE >= DATE '2024-03-12'
    ) AS rows_stored
FROM written
GROUP BY job, table_name
