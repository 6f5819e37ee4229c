SELECT a.*, coalesce(u.token, d.token) AS push_token, fallback_body AS notification_body
FROM {{valid_alerts}} a
LEFT JOIN {{device_contacts}} d ON d.device_id = a.device_id
LEFT JOIN {{user_contacts}} u ON u.user_id = a.user_id
WHERE push_token IS NOT NULL
