-- The stored hires, with a null seq, and each complete batch row once.
SELECT * FROM hired_employees
UNION BY NAME
SELECT * FROM hire_batches WHERE ${row_is_complete}
