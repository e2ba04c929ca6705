WITH stored AS (
    SELECT 'departments' AS table_name, id, department AS name FROM departments
    UNION ALL BY NAME SELECT 'jobs' AS table_name, id, job AS name FROM jobs
    UNION ALL BY NAME SELECT 'hired_employees' AS table_name, * FROM hired_employees
)
SELECT table_name, id, name, strftime(hire_datetime, '%Y-%m-%dT%H:%M:%SZ') AS datetime,
    department_id, job_id,
    CASE WHEN table_name = 'hired_employees' AND job_id IS NULL THEN 'skipped'
        WHEN name <> '' AND (${cell_is_missing}) THEN 'altered'
        WHEN microsecond(hire_datetime) % 1000000 <> 0 THEN 'altered'
        ELSE 'same' END AS reload
FROM (SELECT *, name AS cell FROM stored)
