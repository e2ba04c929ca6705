SELECT row_no, t.outcome, a.* EXCLUDE (row_no)
FROM (${typed_staged_hires}) t LEFT JOIN (${accept_hires}) a USING (row_no)
WHERE NOT t.is_empty
