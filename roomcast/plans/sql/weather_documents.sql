-- Weather responses, with the body as JSON where the fetch succeeded and gave an object.
SELECT *,
    CASE WHEN http_status BETWEEN 200 AND 299 AND try(json_type(body)) = 'OBJECT'
        THEN body::JSON END AS doc
FROM weather_responses
