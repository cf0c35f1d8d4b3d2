-- uses: staged_fields, audit_staged_lines
SELECT run_id, target_table, [nullif(f, '') FOR f IN fields] AS v
FROM staged_fields ANTI JOIN audit_staged_lines USING (file_name, line_no)
