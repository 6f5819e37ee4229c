WITH declared AS (
    SELECT table_name, rtrim(entry, '!') AS column_name, entry LIKE '%!' AS required
    FROM (
        SELECT 'readings' AS table_name, unnest(['device_id!', 'user_id!', 'ts!', 'temp_interior_c',
            'temp_exterior_c', 'samples_averaged', 'uptime_s', 'wifi_rssi_dbm', 'firmware_version',
            'processed_at', 'ingest_source']) AS entry
        UNION ALL
        SELECT 'weather_hours', unnest(['forecast_hour!', 'temp!', 'humidity!'])
        UNION ALL
        SELECT 'prediction_runs', unnest(['prediction_hour!', 'device_id!', 'predicted_temp_c',
            'will_increase_6h', 'created_at!'])
    )
), counts AS (
    SELECT 'readings' AS table_name, count(*) AS total_rows, count(COLUMNS(*))
    FROM readings
    UNION ALL BY NAME
    SELECT 'weather_hours' AS table_name, count(*) AS total_rows, count(COLUMNS(*))
    FROM weather_hours
    UNION ALL BY NAME
    SELECT 'prediction_runs' AS table_name, count(*) AS total_rows, count(COLUMNS(*))
    FROM prediction_runs
), present AS (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME column_name VALUE filled
)
SELECT table_name, column_name,
    CASE
        WHEN filled IS NULL THEN 'missing'
        WHEN required IS NULL THEN 'unknown'
        WHEN required AND filled < counts.total_rows THEN 'null_in_required'
        ELSE 'ok'
    END AS finding,
    counts.total_rows - filled AS null_rows, counts.total_rows
FROM declared FULL JOIN present USING (table_name, column_name) JOIN counts USING (table_name)
