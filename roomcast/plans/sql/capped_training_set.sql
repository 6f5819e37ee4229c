SELECT * FROM {{temperature_training_set}}
ORDER BY ts DESC, reading_id DESC, real_outdoor_temp NULLS LAST, humidity NULLS LAST
LIMIT 100000
