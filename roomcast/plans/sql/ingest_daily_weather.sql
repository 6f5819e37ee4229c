SELECT response_id, to_timestamp((entry ->> 'time_epoch')::BIGINT) AS forecast_hour, location_name,
    (entry ->> 'temp_c')::DOUBLE AS temp_c, (entry ->> 'humidity')::DOUBLE AS humidity,
    (entry ->> 'feelslike_c')::DOUBLE AS feelslike_c, (entry ->> 'wind_kph')::DOUBLE AS wind_kph,
    coalesce(entry ->> '$.condition.text', '') AS condition_text, fetched_at
FROM (
    SELECT response_id, fetched_at, unnest(entries) AS entry,
        CASE WHEN json_type(doc, '$.location.name') = 'VARCHAR'
            AND (doc ->> '$.location.name') <> ''
            THEN doc ->> '$.location.name' ELSE requested_location END AS location_name
    FROM {{accepted_daily_responses}}
)
