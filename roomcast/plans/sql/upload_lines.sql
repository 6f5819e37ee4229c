-- The non-blank lines of all uploaded files.
SELECT object_path, landed_at, line_no, regexp_replace(piece, '\r$', '') AS line
FROM (
    SELECT object_path, landed_at, unnest(pieces) AS piece,
        generate_subscripts(pieces, 1) AS line_no
    FROM (SELECT *, string_split(body, chr(10)) AS pieces FROM upload_files)
)
WHERE regexp_matches(piece, '\S')
