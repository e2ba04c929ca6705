WITH waiting AS (
    SELECT 'departments' AS table_name, department_id AS id, hire_datetime
    FROM hired_employees
    WHERE department_id NOT IN (SELECT id FROM departments)
    UNION ALL
    SELECT 'jobs', job_id, hire_datetime
    FROM hired_employees
    WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM jobs)
),
delivered AS (
    SELECT table_name, id, arg_max(name, line_no) AS name
    FROM (${typed_delivery})
    WHERE NOT malformed
    GROUP BY ALL
)
SELECT
    table_name,
    id,
    count(*) AS hires,
    count(*) FILTER (year(hire_datetime) = 2021) AS hires_2021,
    any_value(name) AS delivered_name
FROM waiting LEFT JOIN delivered USING (table_name, id)
GROUP BY ALL
