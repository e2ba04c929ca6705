SELECT
    id,
    count(seq) < count(*) AS is_stored,
    count(seq) AS batch_rows,
    count(DISTINCT row(name, hire_datetime, department_id, job_id)) AS variants
FROM (SELECT * FROM hired_employees UNION BY NAME SELECT * FROM hire_batches WHERE id IS NOT NULL)
GROUP BY id
HAVING count(*) > 1
