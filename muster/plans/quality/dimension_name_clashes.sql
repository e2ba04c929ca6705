WITH claims AS (
    SELECT table_name, name, id, upload_id
    FROM (${typed_uploads})
    WHERE table_name <> 'hired_employees' AND id IS NOT NULL
    UNION ALL SELECT 'departments', department, id, NULL FROM departments
    UNION ALL SELECT 'jobs', job, id, NULL FROM jobs
)
SELECT
    table_name, name, id, bool_or(upload_id IS NULL) AS is_stored, min(upload_id) AS first_upload_id
FROM claims
GROUP BY table_name, name, id
QUALIFY count(*) OVER (PARTITION BY table_name, name) > 1
