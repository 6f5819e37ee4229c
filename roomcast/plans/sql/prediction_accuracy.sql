WITH actuals AS {{hourly_means}}, scored AS (
    SELECT created_at, abs(predicted_temp_c - a.temperature_in) AS error,
        will_increase_6h AS called,
        b.temperature_in - a.temperature_in > 0.5 AS rose
    FROM (SELECT DISTINCT * FROM prediction_runs) p
    LEFT JOIN actuals a ON a.device_id = p.device_id AND a.hour_ts = prediction_hour
    LEFT JOIN actuals b ON b.device_id = p.device_id
        AND b.hour_ts = prediction_hour + INTERVAL 6 HOUR
)
SELECT created_at, count(error) AS scored_rows, avg(error) AS mae,
    count(*) FILTER (called AND rose) AS true_positives,
    count(*) FILTER (called AND NOT rose) AS false_positives,
    count(*) FILTER (NOT called AND rose) AS false_negatives,
    count(*) FILTER (NOT called AND NOT rose) AS true_negatives
FROM scored
GROUP BY created_at
