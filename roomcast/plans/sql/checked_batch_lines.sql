-- The lines of the batch files, with their four fields and any reason why they are bad.
WITH documents AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line::JSON END AS doc
    FROM {{upload_lines}}
    WHERE starts_with(object_path, 'batch/')
), fields AS (
    SELECT *,
        CASE WHEN json_type(doc, 'device_id') = 'VARCHAR' THEN doc ->> 'device_id' END AS device_id,
        CASE WHEN (doc ->> 'timestamp') LIKE '____-__-__T__:__%'
            THEN try_cast(doc ->> 'timestamp' AS TIMESTAMPTZ) END AS ts,
        CASE WHEN json_type(doc, 'value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> 'value')::DOUBLE END AS value,
        CASE WHEN (doc ->> 'processed_at') LIKE '____-__-__T__:__%'
            THEN try_cast(doc ->> 'processed_at' AS TIMESTAMPTZ) END AS processed_at
    FROM documents
)
SELECT *,
    CASE
        WHEN doc IS NULL THEN 'malformed_json'
        WHEN NOT list_has_all(['device_id', 'timestamp', 'value', 'processed_at'], json_keys(doc))
            THEN 'unknown_field'
        WHEN device_id IS NULL AND (doc ->> 'device_id') IS NOT NULL
            OR ts IS NULL AND (doc ->> 'timestamp') IS NOT NULL
            OR value IS NULL AND (doc ->> 'value') IS NOT NULL
            OR processed_at IS NULL AND (doc ->> 'processed_at') IS NOT NULL THEN 'invalid_value'
    END AS error_type
FROM fields
