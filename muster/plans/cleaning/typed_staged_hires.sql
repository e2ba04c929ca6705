WITH records AS (
    SELECT row_no, file_id, [id, name, datetime, department_id, job_id] AS cells FROM staged_hires
)
${typed_records}
