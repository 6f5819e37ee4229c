SELECT *, json_extract(doc, '$.list[*]') AS entries
FROM {{weather_documents}}
WHERE provider = 'list'
    AND doc IS NOT NULL
    AND coalesce(json_type(doc, '$.list'), 'ARRAY') = 'ARRAY'
    AND [] = [e FOR e IN entries
        IF coalesce(json_type(e, '$.dt'), '') NOT IN ('BIGINT', 'UBIGINT')
        OR coalesce(json_type(e, '$.main.temp'), '') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR coalesce(json_type(e, '$.main.humidity'), '') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')]
