WITH accepted AS (
    SELECT response_id FROM {{accepted_daily_responses}}
    UNION ALL
    SELECT response_id FROM {{accepted_list_responses}}
), hours AS (
    SELECT response_id, forecast_hour FROM {{ingest_daily_weather}}
    UNION ALL
    SELECT response_id, forecast_hour FROM {{ingest_list_weather}}
)
SELECT response_id, provider,
    CASE
        WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
        WHEN response_id NOT IN (SELECT response_id FROM accepted) THEN 'invalid'
        WHEN count(forecast_hour) = 0 THEN 'empty'
        ELSE 'ok'
    END AS status,
    count(forecast_hour) AS rows_inserted,
    min(forecast_hour) AS first_hour, max(forecast_hour) AS last_hour
FROM weather_responses LEFT JOIN hours USING (response_id)
WHERE provider IN ('daily', 'list')
GROUP BY response_id, provider, http_status
