SELECT *, json_extract(doc, '$.forecast.forecastday[*].hour[*]') AS entries
FROM {{weather_documents}}
WHERE provider = 'daily'
    AND json_type(doc, '$.forecast.forecastday') = 'ARRAY'
    AND [] = [d FOR d IN json_extract(doc, '$.forecast.forecastday[*]')
        IF json_type(d, '$.hour') IS DISTINCT FROM 'ARRAY']
    AND [] = [e FOR e IN entries
        IF coalesce(json_type(e, '$.time_epoch'), '') NOT IN ('BIGINT', 'UBIGINT')
        OR list_has_any(json_type(e, ['$.temp_c', '$.humidity', '$.feelslike_c', '$.wind_kph']),
            ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT'])]
