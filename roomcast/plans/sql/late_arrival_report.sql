SELECT ts::DATE AS event_date, coalesce(ingest_source, 'unknown') AS ingest_source,
    count(*) AS row_count,
    count(*) - count(delay) AS unknown_rows, count(*) FILTER (delay > 7200) AS late_rows,
    max(delay) AS max_delay_s
FROM (SELECT *, (epoch_us(processed_at) - epoch_us(ts)) / 1e6 AS delay FROM readings)
GROUP BY ALL
