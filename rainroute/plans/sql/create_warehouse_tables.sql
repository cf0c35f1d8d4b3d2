-- uses: warehouse_columns, accepted_lines
SELECT table_name, column_name, position, data_type, count(v[position]) AS filled_rows
FROM warehouse_columns LEFT JOIN accepted_lines ON target_table = table_name
GROUP BY ALL
