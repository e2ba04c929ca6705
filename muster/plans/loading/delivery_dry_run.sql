WITH lines AS (
    SELECT
        * EXCLUDE (id, outcome),
        CASE
            WHEN blank THEN 'blank'
            WHEN malformed THEN 'malformed'
            WHEN is_empty THEN 'empty'
            WHEN outcome <> 'accepted' THEN 'rejected'
        END AS fault,
        CASE WHEN fault IS NULL THEN id END AS good_id
    FROM (${typed_delivery})
    WHERE table_name = 'hired_employees'
)
SELECT
    line_no,
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN line_no < max(line_no) OVER w THEN 'superseded'
        WHEN h.id IS NULL THEN 'insert'
        WHEN l.name = h.name AND l.hire_datetime = h.hire_datetime
            AND l.department_id = h.department_id AND l.job_id = h.job_id THEN 'unchanged'
        ELSE 'update'
    END AS outcome,
    good_id AS id,
    CASE WHEN outcome = 'superseded' THEN max(line_no) OVER w END AS winning_line_no
FROM lines l LEFT JOIN hired_employees h ON h.id = good_id
WINDOW w AS (PARTITION BY good_id)
