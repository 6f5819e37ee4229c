SELECT device_id, date_trunc('hour', ts) AS hour_ts,
    count(value) FILTER (NOT late) AS count_before, avg(value) FILTER (NOT late) AS mean_before,
    count(value) AS count_after, avg(value) AS mean_after
FROM (
    SELECT device_id, ts, temp_interior_c AS value, false AS late FROM readings
    UNION ALL
    SELECT device_id, ts, value, true FROM {{loaded_batch_rows}}
    WHERE device_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
)
GROUP BY ALL
HAVING bool_or(late)
