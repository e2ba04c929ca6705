WITH names (table_name, row_key, column_name, name) AS (
    SELECT 'hire_batches', seq, 'name', name FROM hire_batches
    UNION SELECT 'hired_employees', id, 'name', name FROM hired_employees
    UNION SELECT 'departments', id, 'department', department FROM departments
    UNION SELECT 'jobs', id, 'job', job FROM jobs
),
gaps (seq, column_name) AS (
    SELECT seq, 'id' FROM hire_batches WHERE id IS NULL
    UNION SELECT seq, 'name' FROM hire_batches WHERE name IS NULL
    UNION SELECT seq, 'hire_datetime' FROM hire_batches WHERE hire_datetime IS NULL
    UNION SELECT seq, 'department_id' FROM hire_batches WHERE department_id IS NULL
)
SELECT table_name, row_key, column_name, 'too_long' AS rule, length(name)::INT AS value_length
FROM names
WHERE length(name) > 255
UNION ALL
SELECT 'hire_batches', seq, column_name, 'required', NULL FROM gaps
