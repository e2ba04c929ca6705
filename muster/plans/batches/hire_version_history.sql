WITH changed AS (
    SELECT *
    FROM (
        SELECT *, row(name, hire_datetime, department_id, job_id) AS state FROM (${hire_versions})
    )
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY seq NULLS FIRST)
)
SELECT
    id, name, hire_datetime, department_id, job_id,
    row_number() OVER w AS version,
    received_at AS valid_from,
    lead(received_at) OVER w AS valid_to,
    lead(id) OVER w IS NULL AS is_current
FROM changed
WINDOW w AS (PARTITION BY id ORDER BY seq NULLS FIRST)
