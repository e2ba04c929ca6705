SELECT
    upload_id,
    table_name,
    status,
    CASE WHEN status = 'ok' THEN len(records) END AS records,
    bool_and(status = 'ok') OVER (PARTITION BY upload_id) AS upload_ok
FROM (${upload_files})
