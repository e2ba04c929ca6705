-- Every uploaded file with its status and the cells of its records.
WITH sent AS (
    SELECT upload_id, 'departments' AS table_name, 2 AS width, file_departments AS bytes
    FROM uploads
    UNION ALL SELECT upload_id, 'jobs', 2, file_jobs FROM uploads
    UNION ALL SELECT upload_id, 'hired_employees', 5, file_hired_employees FROM uploads
),
decoded AS MATERIALIZED (
    SELECT *, regexp_replace(try(decode(bytes)), '^\x{FEFF}', '') AS content FROM sent
),
split AS MATERIALIZED (
    SELECT *, [
        ${csv_record_cells}
        FOR line IN regexp_extract_all(
            content || chr(10),
            '((?:"(?:[^"]|"")*")?[^,\r\n]*(?:,(?:"(?:[^"]|"")*")?[^,\r\n]*)*)[\r\n]',
            1)
        IF NOT regexp_full_match(line, '[ \t]*')
    ] AS records
    FROM decoded
)
SELECT upload_id, table_name, records, CASE
    WHEN bytes IS NULL THEN 'missing'
    WHEN content IS NULL THEN 'not_utf8'
    WHEN len(records) = 0 THEN 'empty'
    WHEN list_bool_or([r IS NULL OR list_count(r[width + 1:]) > 0 FOR r IN records])
        THEN 'malformed'
    ELSE 'ok'
END AS status
FROM split
