SELECT response_id, to_timestamp((entry ->> 'dt')::BIGINT) AS forecast_hour,
    round_even((entry ->> '$.main.temp')::DECIMAL(18, 8), 2)::DOUBLE AS temp,
    trunc((entry ->> '$.main.humidity')::DOUBLE)::BIGINT AS humidity
FROM (SELECT response_id, unnest(entries) AS entry FROM {{accepted_list_responses}})
