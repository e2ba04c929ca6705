SELECT
    line_no, c[1] AS id, c[2] AS name, c[3] AS datetime, c[4] AS department_id, c[5] AS job_id,
    malformed
FROM (SELECT *, if(malformed, NULL, cells) AS c FROM (${delivery_records}))
WHERE table_name = 'hired_employees' AND NOT blank
