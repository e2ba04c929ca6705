-- DuckDB's edit distance counts bytes, so single edits are tried by code point instead.
WITH tidy AS (SELECT *, ${tidy_name} AS t FROM hired_employees WHERE t <> ''),
pairs AS MATERIALIZED (
    SELECT a.id AS id_a, b.id AS id_b, a.t AS x, b.t AS y
    FROM tidy a JOIN tidy b USING (hire_datetime, department_id)
    WHERE a.id < b.id
        AND a.job_id IS NOT DISTINCT FROM b.job_id
        AND abs(length(a.t) - length(b.t)) <= 1
)
SELECT id_a, id_b, (x <> y)::INT AS distance
FROM pairs
WHERE list_bool_or([
    x[:i] = y[:i] AND (x[i + 2:] = y[i + 2:] OR x[i + 1:] = y[i + 2:] OR x[i + 2:] = y[i + 1:])
    FOR i IN generate_series(0, length(x))
])
