-- uses: flight_file_fields, flight_file_values
SELECT file_name,
    CASE
        WHEN names IS NULL THEN 'bad_header'
        WHEN fields IS NULL THEN 'broken_quoting'
        WHEN len(fields) <> len(names) THEN 'field_count'
        WHEN column_name IS NOT NULL THEN 'bad_value'
        ELSE 'accepted'
    END AS outcome,
    column_name, count(*) AS lines
FROM flight_file_fields
LEFT JOIN (
    SELECT file_name, line_no, arg_min(name, position) AS column_name
    FROM flight_file_values
    WHERE is_first AND NOT fits
    GROUP BY ALL
) USING (file_name, line_no)
WHERE line_text NOT IN ('', header)
GROUP BY ALL
