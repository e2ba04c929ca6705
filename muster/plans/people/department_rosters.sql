WITH paged AS (
    SELECT
        d.id AS department_id,
        department,
        (row_number() OVER (PARTITION BY d.id ORDER BY h.id) - 1) // 1000 + 1 AS page,
        h.id,
        name
    FROM departments d LEFT JOIN hired_employees h ON h.department_id = d.id
)
SELECT
    department_id,
    department,
    page,
    coalesce(list({'id': id, 'name': name} ORDER BY id) FILTER (id IS NOT NULL), []) AS employees
FROM paged
GROUP BY ALL
