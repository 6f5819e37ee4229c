WITH reporting AS (
    SELECT device_id,
        last(user_id ORDER BY ts, reading_id) FILTER (user_id <> '') AS reported_owner,
        max(ts) AS last_ts
    FROM readings
    WHERE ts >= TIMESTAMPTZ '2025-03-12 15:00:00+00' - INTERVAL 7 DAY
    GROUP BY device_id
)
SELECT device_id, nullif(user_id, '') AS registered_owner, reported_owner, last_ts,
    CASE
        WHEN devices.device_id IS NULL THEN 'unregistered'
        WHEN last_ts IS NULL THEN 'silent'
        WHEN reported_owner <> coalesce(user_id, '') THEN 'owner_differs'
    END AS finding
FROM devices FULL JOIN reporting USING (device_id)
WHERE finding IS NOT NULL
