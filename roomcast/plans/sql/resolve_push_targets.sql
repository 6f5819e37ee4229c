SELECT device_id, owner AS user_id, coalesce(u.token, d.token) AS push_token,
    CASE
        WHEN u.token IS NOT NULL THEN 'user'
        WHEN d.token IS NOT NULL THEN 'device'
        ELSE 'none'
    END AS token_source
FROM {{device_contacts}} d LEFT JOIN {{user_contacts}} u ON u.user_id = owner
