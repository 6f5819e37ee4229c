SELECT * FROM forecast_runs
WHERE generated_at > TIMESTAMPTZ '2025-03-11 15:00:00+00' - INTERVAL 65 MINUTE
    AND forecast_timestamp >= TIMESTAMPTZ '2025-03-11 15:00:00+00'
    AND forecast_timestamp <= TIMESTAMPTZ '2025-03-11 15:00:00+00' + INTERVAL 6 HOUR
