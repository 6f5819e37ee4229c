SELECT object_path,
    CASE
        WHEN count(line) = 0 THEN 'empty'
        WHEN count(error_type) > 0 THEN 'refused'
        ELSE 'loaded'
    END AS status,
    count(line) AS line_count, count(error_type) AS bad_lines,
    CASE WHEN count(error_type) = 0 THEN count(line) ELSE 0 END AS rows_loaded
FROM upload_files LEFT JOIN {{checked_batch_lines}} USING (object_path)
WHERE starts_with(object_path, 'batch/')
GROUP BY object_path
