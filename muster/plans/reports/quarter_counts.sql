count(*) FILTER (quarter(hire_datetime) = 1) AS Q1,
count(*) FILTER (quarter(hire_datetime) = 2) AS Q2,
count(*) FILTER (quarter(hire_datetime) = 3) AS Q3,
count(*) FILTER (quarter(hire_datetime) = 4) AS Q4
