SELECT from_department_id, to_department_id, count(*) AS moves, count(DISTINCT id) AS hires
FROM (
    SELECT
        id,
        lag(department_id) OVER (PARTITION BY id ORDER BY seq NULLS FIRST) AS from_department_id,
        department_id AS to_department_id
    FROM (${hire_versions})
)
WHERE from_department_id <> to_department_id
GROUP BY ALL
