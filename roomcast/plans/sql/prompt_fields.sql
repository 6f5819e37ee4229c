SELECT message_id, device_id, strftime(timezone('America/La_Paz', due), '%H:%M') AS local_time,
    CASE
        WHEN predicted_temp >= 32 THEN 'very_high'
        WHEN predicted_temp >= 28 THEN 'high'
        ELSE 'pleasant'
    END AS severity,
    temp_text, feels_text
FROM {{valid_alerts}}
