SELECT * FROM {{sensor_bodies}} WHERE payload_id IS NOT NULL
