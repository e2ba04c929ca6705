WITH classified AS (
    SELECT DISTINCT
        *,
        ${row_is_complete}
            AND id NOT IN (SELECT id FROM hired_employees)
            AND seq = min(seq) OVER (PARTITION BY id) AS is_new
    FROM hire_batches
)
SELECT id, name, hire_datetime, department_id, job_id, batch_id
FROM classified
QUALIFY bool_and(is_new) OVER (PARTITION BY batch_id)
