SELECT user_id, coalesce(nullif(fcmtoken, ''), nullif(fcm_token, '')) AS token FROM app_users
