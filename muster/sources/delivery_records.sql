-- Every line of the three files of a delivery, with its cells.
SELECT
    *,
    regexp_full_match(line, '[ \t]*') AS blank,
    ${csv_record_cells} AS cells,
    cells IS NULL OR list_count(cells[width + 1:]) > 0 AS malformed
FROM (
    SELECT 'departments' AS table_name, 2 AS width, * FROM department_lines
    UNION ALL SELECT 'jobs', 2, * FROM job_lines
    UNION ALL SELECT 'hired_employees', 5, * FROM hire_lines
)
