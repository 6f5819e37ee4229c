WITH named AS (
    SELECT device_id, user_id FROM {{normalize_payloads}}
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, payload_id DESC) = 1
)
SELECT device_id, coalesce(named.user_id, nullif(d.user_id, '')) AS user_id,
    CASE
        WHEN named.user_id IS NOT NULL THEN 'payload'
        WHEN d.user_id <> '' THEN 'registry'
        ELSE 'none'
    END AS owner_source,
    s.last_seen, s.temp_interior_c
FROM {{upsert_device_snapshot}} s
LEFT JOIN named USING (device_id)
LEFT JOIN devices d USING (device_id)
