-- uses: accepted_lines
SELECT run_id,
    count(f.v) AS fact_rows,
    count(f.v) - count(DISTINCT f.v[1:3]) AS repeated_keys,
    count(f.v) FILTER (NOT has_date) AS unknown_date,
    count(f.v) FILTER (NOT has_origin) AS unknown_origin,
    count(f.v) FILTER (NOT has_dest) AS unknown_dest,
    count(f.v) FILTER (NOT has_route) AS unknown_route,
    (SELECT count(*) FROM (
        SELECT a.v[2] FROM accepted_lines AS a
        WHERE a.run_id = runs.run_id AND a.target_table = 'airports' AND a.v[2] IS NOT NULL
        GROUP BY 1 HAVING count(*) > 1
    )) AS shared_codes
FROM (SELECT DISTINCT run_id FROM staged_csv_lines) AS runs
LEFT JOIN (
    SELECT run_id, v,
        EXISTS (FROM accepted_lines AS d WHERE d.run_id = f.run_id AND d.target_table = 'dates' AND d.v[1] = f.v[1])
            AS has_date,
        EXISTS (FROM accepted_lines AS d WHERE d.run_id = f.run_id AND d.target_table = 'airports' AND d.v[2] = f.v[2])
            AS has_origin,
        EXISTS (FROM accepted_lines AS d WHERE d.run_id = f.run_id AND d.target_table = 'airports' AND d.v[2] = f.v[3])
            AS has_dest,
        EXISTS (FROM accepted_lines AS d
            WHERE d.run_id = f.run_id AND d.target_table = 'flights' AND d.v[3] = f.v[2] AND d.v[4] = f.v[3])
            AS has_route
    FROM accepted_lines AS f
    WHERE target_table = 'final_dataset'
) AS f USING (run_id)
GROUP BY run_id
