-- The numbered records of all readable uploaded files.
SELECT
    upload_id, table_name, generate_subscripts(records, 1) AS record_no, unnest(records) AS cells
FROM (${upload_files})
WHERE status = 'ok'
