WITH held AS (
    SELECT hour_ts, avg(weather_temp) AS temp_before, avg(weather_humidity) AS humidity_before,
        count(*) AS devices
    FROM {{hourly_enriched}}
    GROUP BY ALL
), outside AS (
    SELECT forecast_hour AS hour_ts, avg(temp_c) AS weather_temp, avg(humidity) AS weather_humidity
    FROM {{unify_weather_shapes}}
    GROUP BY ALL
)
SELECT *
FROM held LEFT JOIN outside USING (hour_ts)
WHERE (temp_before IS NULL) <> (weather_temp IS NULL) OR abs(temp_before - weather_temp) > 1e-10
    OR (humidity_before IS NULL) <> (weather_humidity IS NULL)
    OR abs(humidity_before - weather_humidity) > 1e-10
