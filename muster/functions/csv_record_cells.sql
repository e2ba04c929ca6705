-- The fields of `line` as a list, unquoted and null where empty; null if its quotes are broken.
CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*)?,)+') THEN [
    nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
    FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
] END
