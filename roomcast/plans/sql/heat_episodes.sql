WITH marked AS (
    SELECT *, coalesce(lag(temperature_in) OVER device < 28
        OR lag(hour_ts) OVER device < hour_ts - INTERVAL 6 HOUR, true) AS starts
    FROM {{hourly_series}}
    WINDOW device AS (PARTITION BY device_id ORDER BY hour_ts)
), numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY device_id ORDER BY hour_ts) AS episode
    FROM marked
    WHERE temperature_in >= 28
), spells AS (
    SELECT device_id, min(hour_ts) AS first_hour, max(hour_ts) AS last_hour, count(*) AS hot_hours,
        max(temperature_in) AS peak_temp
    FROM numbered
    GROUP BY device_id, episode
), alerts AS {{valid_alerts}}
SELECT s.*, min(published_at) AS first_warned_at,
    CASE
        WHEN min(published_at) IS NOT NULL THEN 'warned'
        WHEN first_hour >= (SELECT min(published_at) FROM alerts)
            AND last_hour <= (SELECT max(published_at) FROM alerts) THEN 'missed'
        ELSE 'unknown'
    END AS verdict
FROM spells s LEFT JOIN alerts a ON a.device_id = s.device_id
    AND date_trunc('hour', due) BETWEEN greatest(first_hour, published_at) AND last_hour
GROUP BY s.device_id, first_hour, last_hour, hot_hours, peak_temp
