-- The usable alerts, with the parts of their wording that do not depend on the recipient.
SELECT * REPLACE (coalesce(feels_like, predicted_temp) AS feels_like),
    CASE WHEN forecast_for LIKE '____-__-__T__:__%' THEN try_cast(forecast_for AS TIMESTAMPTZ) END
        AS due,
    regexp_replace(predicted_temp::VARCHAR, '\.0$', '') AS temp_text,
    regexp_replace(coalesce(feels_like, predicted_temp)::VARCHAR, '\.0$', '') AS feels_text,
    CASE
        WHEN predicted_temp >= 32 THEN 'Alerta de calor'
        WHEN predicted_temp >= 28 THEN 'Temperatura alta proxima'
        ELSE 'Pronostico de temperatura'
    END AS notification_title,
    'En 6 horas la temperatura llegará a ' || temp_text || '°C. Considera ventilar el espacio.'
        AS fallback_body
FROM {{decode_alert_messages}}
WHERE status = 'ok'
