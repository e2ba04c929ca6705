(id IS NOT NULL AND name IS NOT NULL AND hire_datetime IS NOT NULL AND department_id IS NOT NULL)
