SELECT * FROM {{hourly_means}}
WHERE hour_ts >= TIMESTAMPTZ '2025-03-12 15:00:00+00' - INTERVAL 30 DAY
