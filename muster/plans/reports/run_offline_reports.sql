SELECT report, position, id, department, job, Q1, Q2, Q3, Q4, hired
FROM (
    SELECT 'quarterly' AS report, row_number() OVER (ORDER BY department, job) AS position, *
    FROM (${quarterly_hires})
    UNION ALL BY NAME
    SELECT 'above_average' AS report, row_number() OVER (ORDER BY hired DESC, id) AS position, *
    FROM (${departments_above_average_known_job})
)
