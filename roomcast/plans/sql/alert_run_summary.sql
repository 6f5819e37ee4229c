SELECT count(*) AS total_rows, count(DISTINCT device_id) AS devices_processed,
    (SELECT count(*) FROM {{check_new_forecasts}}) AS published,
    coalesce(max(generated_at), TIMESTAMPTZ '2025-03-11 12:55:00+00') AS next_cursor
FROM {{unchecked_forecasts}}
