-- uses: audit_staged_lines
SELECT run_id, target_table,
    CASE
        WHEN max(bad_lines) OVER (PARTITION BY run_id ORDER BY turn ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) > 0
            THEN 'skipped'
        WHEN staged_lines = 0 THEN 'absent' WHEN bad_lines > 0 THEN 'failed' ELSE 'loaded'
    END AS status,
    staged_lines, bad_lines, if(status = 'loaded', staged_lines, 0) AS loaded_rows
FROM (
    SELECT run_id, target_table, turn, count(line_text) AS staged_lines, count(reason) AS bad_lines
    FROM (SELECT DISTINCT run_id FROM staged_csv_lines)
    CROSS JOIN (VALUES (1, 'flights'), (2, 'dates'), (3, 'airports'), (4, 'final_dataset')) AS turns(turn, target_table)
    LEFT JOIN staged_csv_lines USING (run_id, target_table)
    LEFT JOIN audit_staged_lines USING (run_id, target_table, file_name, line_no)
    GROUP BY ALL
)
