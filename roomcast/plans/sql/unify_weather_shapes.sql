SELECT 'stored' AS source_shape, * FROM weather_hours
UNION ALL BY NAME
SELECT 'daily' AS source_shape, * EXCLUDE (response_id) FROM {{ingest_daily_weather}}
UNION ALL BY NAME
SELECT 'list' AS source_shape, forecast_hour, requested_location AS location_name, temp AS temp_c,
    humidity::DOUBLE AS humidity, fetched_at
FROM {{ingest_list_weather}} JOIN weather_responses USING (response_id)
