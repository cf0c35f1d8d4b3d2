SELECT *,
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN
        [if(f[1] = '"', replace(f[2:-3], '""', '"'), f[:-2])
         FOR f IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')]
    END AS fields
FROM staged_csv_lines
