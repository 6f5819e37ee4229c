SELECT event_date, event_date < DATE '2024-03-12' AS expired, count(*) AS rows_before,
    count(*) FILTER (event_date >= DATE '2024-03-12') AS rows_after
FROM (SELECT ts::DATE AS event_date FROM readings)
GROUP BY event_date
