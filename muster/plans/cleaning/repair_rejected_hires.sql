WITH records AS (
    SELECT
        row_no,
        [id, name, trim(datetime, ' ,'), department_id, job_id] AS cells,
        trim(datetime, ' ,') <> datetime AS date_trimmed
    FROM staged_hires
)
SELECT row_no, id, name, hire_datetime, department_id, job_id, date_trimmed, gaps[5] AS job_missing
FROM (${typed_records})
WHERE (outcome = 'accepted' AND date_trimmed) OR (outcome = 'bad_job_id' AND job_missing)
