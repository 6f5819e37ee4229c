SELECT device_id, ts::DATE AS event_date, count(*) AS reading_count,
    min(temp_interior_c) AS min_temp_c,
    avg(temp_interior_c) AS mean_temp_c, max(temp_interior_c) AS max_temp_c
FROM readings
WHERE ts >= TIMESTAMPTZ '2025-03-12 15:00:00+00' - INTERVAL 7 DAY
GROUP BY ALL
