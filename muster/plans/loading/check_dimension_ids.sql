SELECT upload_id, table_name, record_no, if(gaps[1], '', cells[1]) AS id_text, name
FROM (${typed_uploads})
WHERE table_name <> 'hired_employees' AND id IS NULL AND NOT is_empty
