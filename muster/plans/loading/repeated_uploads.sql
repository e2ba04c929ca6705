SELECT
    upload_id,
    min(upload_id) OVER w AS first_upload_id,
    row_number() OVER w - 1 AS repeat_no,
    file_departments IS NOT DISTINCT FROM first_value(file_departments) OVER w
        AND file_jobs IS NOT DISTINCT FROM first_value(file_jobs) OVER w AS same_request
FROM uploads
WHERE octet_length(file_hired_employees) > 0
WINDOW w AS (PARTITION BY file_hired_employees ORDER BY upload_id)
QUALIFY repeat_no > 0
