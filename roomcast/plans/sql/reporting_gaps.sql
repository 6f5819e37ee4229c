SELECT device_id, min(hour_ts) AS first_missing_hour, max(hour_ts) AS last_missing_hour,
    count(*) AS missing_hours
FROM (
    SELECT *, epoch(hour_ts) - 3600 * row_number() OVER (PARTITION BY device_id ORDER BY hour_ts)
        AS gap
    FROM {{regularize_hourly_series}}
    WHERE is_filled
)
GROUP BY device_id, gap
