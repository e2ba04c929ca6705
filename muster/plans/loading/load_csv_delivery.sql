WITH stored AS (
    SELECT 'hired_employees' AS table_name, * FROM hired_employees
    UNION ALL BY NAME SELECT 'departments' AS table_name, id, department AS name FROM departments
    UNION ALL BY NAME SELECT 'jobs' AS table_name, id, job AS name FROM jobs
),
${delivery_decisions}
SELECT merged.* FROM merged JOIN decisions USING (table_name) WHERE status = 'loaded'
UNION ALL
SELECT stored.* FROM stored JOIN decisions USING (table_name) WHERE status <> 'loaded'
