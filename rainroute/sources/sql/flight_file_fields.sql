WITH split AS (
    SELECT file_name, line_no, line_text,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN
            [if(f[1] = '"', replace(f[2:-3], '""', '"'), f[:-2])
             FOR f IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')]
        END AS fields
    FROM flight_csv_lines
    WHERE suffix(file_name, '.csv')
)
SELECT *, first(line_text) OVER file AS header, list_transform(first(fields) OVER file, lambda n: lower(n)) AS names
FROM split
WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
