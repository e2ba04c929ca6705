WITH stored AS (SELECT '' AS table_name WHERE false),
${delivery_decisions},
counts AS (
    SELECT
        table_name,
        count(*) AS records,
        count(*) FILTER (is_empty) AS empty,
        count(*) FILTER (NOT is_empty AND good.id IS NULL) AS rejected,
        count(good.id) - count(DISTINCT good.id) AS superseded,
        count(DISTINCT good.id) AS stored
    FROM typed LEFT JOIN good USING (table_name, line_no)
    GROUP BY table_name
)
SELECT v.*, c.* EXCLUDE (table_name)
FROM decisions v LEFT JOIN counts c ON c.table_name = v.table_name AND status = 'loaded'
