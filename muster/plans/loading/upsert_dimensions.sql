WITH stored AS (
    SELECT 'departments' AS table_name, id, department AS name FROM departments
    UNION ALL SELECT 'jobs', id, job FROM jobs
),
${delivery_decisions},
taken AS (
    SELECT table_name
    FROM typed JOIN faults USING (table_name)
    WHERE turn < 3 AND fault IS NULL
    GROUP BY table_name
    HAVING NOT bool_or(malformed)
)
SELECT table_name, id, m.name, s.name AS old_name, CASE
    WHEN s.name IS NULL THEN 'inserted'
    WHEN s.name <> m.name THEN 'renamed'
    ELSE 'unchanged'
END AS action
FROM merged m JOIN taken USING (table_name) LEFT JOIN stored s USING (table_name, id)
UNION ALL
SELECT *, name, 'refused' FROM stored ANTI JOIN taken USING (table_name)
