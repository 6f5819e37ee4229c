SELECT a.* REPLACE (coalesce(a.user_id, owner) AS user_id),
    coalesce(u.token, d.token) AS push_token,
    replace(fallback_body, 'á', 'a') AS notification_body
FROM {{valid_alerts}} a
LEFT JOIN {{device_contacts}} d ON d.device_id = a.device_id
LEFT JOIN {{user_contacts}} u ON u.user_id = coalesce(a.user_id, owner)
WHERE push_token IS NOT NULL
