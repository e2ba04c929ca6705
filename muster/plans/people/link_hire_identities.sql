WITH RECURSIVE tidy AS (
    SELECT DISTINCT id, hire_datetime, ${tidy_name} AS t FROM (${hire_versions}) WHERE t <> ''
),
links AS (
    SELECT a.id, b.id AS other FROM tidy a JOIN tidy b USING (hire_datetime, t) WHERE a.id <> b.id
),
reach (id, origin) AS (
    SELECT id, id FROM links
    UNION
    SELECT other, origin FROM reach JOIN links USING (id) WHERE origin < other
)
SELECT id, min(origin) AS person_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY id
