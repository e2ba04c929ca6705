-- Steps of a WITH clause: the delivery merged into `stored`, and the status of each table.
typed AS MATERIALIZED (SELECT * FROM (${typed_delivery}) WHERE NOT blank),
good AS (
    SELECT table_name, id, name, hire_datetime, department_id, job_id, line_no
    FROM typed
    WHERE if(width = 2, id IS NOT NULL, outcome = 'accepted')
),
merged AS (
    SELECT * EXCLUDE (line_no)
    FROM (SELECT * FROM good UNION ALL BY NAME SELECT * FROM stored)
    QUALIFY line_no IS NOT DISTINCT FROM max(line_no) OVER (PARTITION BY table_name, id)
),
faults AS (
    SELECT table_name, turn, CASE
        WHEN turn = 3 THEN NULL
        WHEN table_name IN (SELECT table_name FROM typed WHERE id IS NULL AND NOT is_empty)
            THEN 'bad_id'
        WHEN table_name IN (
            SELECT table_name FROM merged GROUP BY table_name HAVING count(DISTINCT name) < count(*)
        ) THEN 'name_clash'
    END AS fault
    FROM (VALUES ('departments', 1), ('jobs', 2), ('hired_employees', 3)) AS t (table_name, turn)
),
decisions AS (
    SELECT table_name, CASE
        WHEN (SELECT count(DISTINCT table_name) < 3 OR bool_or(malformed) FROM typed)
            THEN 'unreadable'
        WHEN turn > (SELECT min(turn) FROM faults WHERE fault IS NOT NULL) THEN 'skipped'
        ELSE coalesce(fault, 'loaded')
    END AS status
    FROM faults
)
