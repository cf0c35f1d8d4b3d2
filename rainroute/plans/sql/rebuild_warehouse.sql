-- uses: accepted_lines, audit_staged_lines
SELECT table_name, n AS rows_loaded, n AS rows_after_create, if(table_name = 'rejected_lines', n, 0) AS rows_after_drop,
    n AS rows_after_reload
FROM (
    SELECT table_name, count(target_table) AS n
    FROM (VALUES ('flights'), ('dates'), ('airports'), ('final_dataset')) AS names(table_name)
    LEFT JOIN accepted_lines ON target_table = table_name
    GROUP BY ALL
    UNION ALL
    SELECT 'rejected_lines', count(*) FROM audit_staged_lines
)
