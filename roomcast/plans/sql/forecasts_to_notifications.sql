SELECT a.*, user_id, push_token,
    CASE
        WHEN device_id = '' THEN 'invalid'
        WHEN push_token IS NULL THEN 'no_token'
        ELSE 'sent'
    END AS outcome,
    CASE
        WHEN outcome <> 'sent' THEN NULL
        WHEN predicted_temp >= 32 THEN 'Alerta de calor'
        ELSE 'Temperatura alta proxima'
    END AS notification_title,
    CASE WHEN outcome = 'sent' THEN 'En 6 horas la temperatura llegara a '
        || regexp_replace(predicted_temp::VARCHAR, '\.0$', '')
        || '°C. Considera ventilar el espacio.'
    END AS notification_body
FROM {{check_fresh_forecasts}} a LEFT JOIN {{resolve_push_targets}} USING (device_id)
