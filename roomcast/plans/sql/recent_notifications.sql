SELECT device_id,
    row_number() OVER (PARTITION BY device_id ORDER BY published_at DESC, message_id DESC)::INT
        AS row_no,
    message_id, published_at AS sent_at, user_id, predicted_temp, notification_title
FROM {{resolved_owner_notifications}}
QUALIFY row_no <= 20
