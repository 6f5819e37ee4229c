WITH series AS {{hourly_series}}, grid AS (
    SELECT device_id, unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR))
        AS hour_ts
    FROM series
    GROUP BY device_id
)
SELECT g.device_id, g.hour_ts,
    CASE WHEN a.hour_ts = g.hour_ts THEN a.temperature_in
        ELSE a.temperature_in + (b.temperature_in - a.temperature_in)
            * (epoch(g.hour_ts) - epoch(a.hour_ts)) / (epoch(b.hour_ts) - epoch(a.hour_ts))
    END AS temperature_in,
    a.hour_ts <> g.hour_ts AS is_filled
FROM grid g
ASOF JOIN series a ON g.device_id = a.device_id AND g.hour_ts >= a.hour_ts
ASOF JOIN series b ON g.device_id = b.device_id AND g.hour_ts <= b.hour_ts
