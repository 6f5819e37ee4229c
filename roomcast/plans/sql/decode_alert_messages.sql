WITH documents AS (
    SELECT message_id, published_at, envelope.message.data AS data,
        try(decode(from_base64(envelope.message.data))::JSON) AS doc
    FROM alert_messages
), checked AS (
    SELECT *,
        CASE
            WHEN coalesce(data, '') = '' THEN 'no_data'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unparsable'
            WHEN json_type(doc, 'device_id') = 'VARCHAR' AND (doc ->> 'device_id') <> ''
                AND json_type(doc, 'predicted_temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'ok'
            ELSE 'missing_fields'
        END AS status,
        CASE WHEN status = 'ok' THEN doc END AS alert
    FROM documents
)
SELECT message_id, published_at, status, alert ->> 'device_id' AS device_id,
    (alert ->> 'predicted_temp')::DOUBLE AS predicted_temp,
    CASE WHEN json_type(alert, 'feels_like') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (alert ->> 'feels_like')::DOUBLE END AS feels_like,
    CASE WHEN json_type(alert, 'forecast_for') = 'VARCHAR'
        THEN alert ->> 'forecast_for' END AS forecast_for,
    CASE WHEN json_type(alert, 'user_id') = 'VARCHAR'
        THEN nullif(alert ->> 'user_id', '') END AS user_id
FROM checked
