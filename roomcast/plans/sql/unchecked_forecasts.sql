SELECT * FROM forecast_runs
WHERE forecast_timestamp >= TIMESTAMPTZ '2025-03-11 15:00:00+00'
    AND generated_at > TIMESTAMPTZ '2025-03-11 12:55:00+00'
