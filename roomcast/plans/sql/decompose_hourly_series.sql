WITH windows AS (
    SELECT *, list(temperature_in) OVER (
        PARTITION BY device_id ORDER BY hour_ts ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING)
            AS around
    FROM {{regularize_hourly_series}}
), trends AS (
    SELECT device_id, hour_ts, temperature_in, hour(hour_ts) AS phase,
        CASE WHEN len(around) = 25
            THEN list_sum(around[2:24]) / 24 + (around[1] + around[25]) / 48 END
            AS trend
    FROM windows
), phases AS (
    SELECT device_id, phase, avg(temperature_in - trend) AS mean FROM trends GROUP BY ALL
), seasons AS (
    SELECT device_id, phase, mean - avg(mean) OVER device AS seasonal
    FROM phases
    WINDOW device AS (PARTITION BY device_id)
    QUALIFY count(mean) OVER device = 24
)
SELECT device_id, hour_ts, temperature_in, trend, seasonal,
    temperature_in - trend - seasonal AS remainder
FROM trends LEFT JOIN seasons USING (device_id, phase)
