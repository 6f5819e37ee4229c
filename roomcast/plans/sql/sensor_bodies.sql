-- Live payloads and the lines of per-user uploads, with their fields and any reason for rejection.
WITH bodies AS (
    SELECT payload_id, NULL AS object_path, NULL AS line_no, received_at, body FROM payloads
    UNION ALL
    SELECT NULL, object_path, line_no, landed_at, line
    FROM {{upload_lines}}
    WHERE regexp_full_match(object_path, 'uploads/[^/]+/\d{4}-\d\d-\d\d/[^/]+_\d+\.ndjson')
        AND try_cast(split_part(object_path, '/', 3) AS DATE) IS NOT NULL
), documents AS (
    SELECT DISTINCT body
    FROM bodies
    WHERE try(json_type(body)) = 'OBJECT'
        AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '0', 'g'),
            '(?i)nan|inf|,\s*[\]}]')
), members AS (
    SELECT body, fullkey, arg_max(type, id) AS type, arg_max_null(value ->> '$', id) AS text
    FROM documents, json_tree(body)
    GROUP BY ALL
), typed AS (
    SELECT body, fullkey,
        CASE WHEN type = 'VARCHAR' THEN nullif(text, '') END AS string,
        CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(try_cast(text AS DOUBLE))
            THEN text::DOUBLE END AS number,
        CASE WHEN number = floor(number) THEN try_cast(text AS BIGINT) END AS whole,
        regexp_replace(string, '^\s+|\s+$', '', 'g') AS numeral,
        CASE
            WHEN regexp_full_match(numeral, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(numeral AS DOUBLE)) THEN numeral::DOUBLE
            WHEN regexp_full_match(numeral, '(?i)0x[0-9a-f]+|0b[01]+') THEN lower(numeral)::BIGINT
            WHEN regexp_full_match(numeral, '(?i)0o[0-7]+') THEN
                list_reduce(string_split(numeral[3:], '')::DOUBLE[],
                    lambda total, digit: total * 8 + digit)
            ELSE number
        END AS lenient,
        coalesce(string, nullif(whole, 0)::VARCHAR) AS id
    FROM members
), fields AS (
    SELECT body,
        coalesce(max(id) FILTER (fullkey = '$.device_id'),
            max(id) FILTER (fullkey = '$.hardware.device_id')) AS device_id,
        max(string) FILTER (fullkey = '$.tenant.user_id') AS user_id,
        coalesce(max(number) FILTER (fullkey = '$.value'),
            max(lenient) FILTER (fullkey = '$.telemetry.temp_interior_c')) AS temp_interior_c,
        max(lenient) FILTER (fullkey = '$.telemetry.temp_exterior_c') AS temp_exterior_c,
        max(whole) FILTER (fullkey = '$.telemetry.samples_averaged') AS samples_averaged,
        max(number) FILTER (fullkey = '$.diagnostics.uptime_s') AS uptime_s,
        max(number) FILTER (fullkey = '$.diagnostics.wifi_rssi_dbm') AS wifi_rssi_dbm,
        max(string) FILTER (fullkey = '$.hardware.firmware_version') AS firmware_version
    FROM typed
    GROUP BY body
)
SELECT bodies.*, fields.* EXCLUDE (body),
    CASE
        WHEN fields.body IS NULL THEN 'malformed_json'
        WHEN device_id IS NULL THEN 'missing_device_id'
        WHEN temp_interior_c IS NULL THEN 'invalid_temperature'
    END AS error_type
FROM bodies LEFT JOIN fields ON bodies.body = fields.body
