WITH recent AS (
    SELECT *, temp_interior_c IN (-127, 85) AS is_error, temp_exterior_c - temp_interior_c AS gap
    FROM readings
    WHERE ts >= TIMESTAMPTZ '2025-03-12 15:00:00+00' - INTERVAL 30 DAY
), hours AS (
    SELECT device_id, min(ts) AS since, max(ts) AS until,
        CASE WHEN count(DISTINCT temp_interior_c) = 1 THEN min(temp_interior_c) END AS value
    FROM recent
    WHERE NOT is_error
    GROUP BY device_id, date_trunc('hour', ts)
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY since)
        - row_number() OVER (PARTITION BY device_id, value ORDER BY since) AS run
    FROM hours
), stuck AS (
    SELECT device_id FROM runs WHERE value IS NOT NULL
    GROUP BY device_id, value, run
    HAVING max(until) >= min(since) + INTERVAL 24 HOUR
), versions AS (
    SELECT device_id, count(*) AS sent, count(*) FILTER (is_error) AS errors, count(gap) AS paired,
        count(*) FILTER (abs(gap - 5) < 1e-9) AS made_up
    FROM recent
    GROUP BY device_id, firmware_version
)
SELECT device_id, sum(sent)::BIGINT AS reading_count, sum(errors)::BIGINT AS error_code_rows,
    sum(if(2 * made_up > paired, made_up, 0))::BIGINT AS made_up_exterior_rows,
    device_id IN (FROM stuck) AS is_stuck
FROM versions
GROUP BY device_id
HAVING error_code_rows > 0 OR device_id IN (FROM stuck) OR made_up_exterior_rows > 0
