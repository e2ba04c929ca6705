SELECT
    row_no,
    if(gaps[1], '', cells[1]) AS id,
    name,
    if(gaps[3], '', cells[3]) AS datetime,
    if(gaps[4], '', cells[4]) AS department_id,
    if(gaps[5], '', cells[5]) AS job_id
FROM (${typed_staged_hires})
WHERE NOT is_empty
