SELECT line_no, line, earlier // 1000 + 1 AS batch_no, (earlier % 1000 + 1)::INT AS position
FROM (
    SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS earlier
    FROM hire_lines
    WHERE NOT regexp_full_match(line, '[ \t]*')
)
