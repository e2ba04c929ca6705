WITH loaded AS MATERIALIZED (${load_csv_delivery})
SELECT department, job, ${quarter_counts}
FROM loaded
JOIN (
    SELECT id AS department_id, name AS department FROM loaded WHERE table_name = 'departments'
) USING (department_id)
JOIN (SELECT id AS job_id, name AS job FROM loaded WHERE table_name = 'jobs') USING (job_id)
WHERE year(hire_datetime) = 2021
GROUP BY ALL
