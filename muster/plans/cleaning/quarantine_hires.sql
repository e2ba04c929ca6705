SELECT staged_hires.*, outcome AS reason
FROM staged_hires JOIN (${typed_staged_hires}) USING (row_no)
WHERE outcome LIKE 'bad%'
