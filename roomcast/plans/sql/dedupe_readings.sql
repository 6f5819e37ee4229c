SELECT device_id, ts, reading_id, user_id, temp_interior_c, temp_exterior_c, ingest_source,
    count(*) OVER (PARTITION BY device_id, ts) AS copies
FROM readings
QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY reading_id) = 1
