SELECT device_id, max(ts) AS last_ts
FROM readings
WHERE ts >= TIMESTAMPTZ '2025-03-12 15:00:00+00' - INTERVAL 7 DAY
GROUP BY device_id
