WITH merged AS (${upsert_hire_batches}), hired_employees AS (SELECT * FROM merged)
SELECT * FROM (${departments_above_average})
