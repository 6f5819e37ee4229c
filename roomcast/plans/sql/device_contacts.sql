SELECT device_id, coalesce(nullif(userid, ''), nullif(user_id, '')) AS owner,
    coalesce(nullif(fcmtoken, ''), nullif(fcm_token, '')) AS token
FROM devices
