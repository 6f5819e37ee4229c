SELECT message_id, push_token, notification_title, notification_body,
    temp_text AS data_predicted_temp,
    feels_text AS data_feels_like, forecast_for AS data_forecast_for, device_id AS data_device_id,
    'high' AS android_priority, 'temperature_alerts' AS android_channel, 'default' AS sound,
    1 AS apns_badge
FROM {{named_user_notifications}}
