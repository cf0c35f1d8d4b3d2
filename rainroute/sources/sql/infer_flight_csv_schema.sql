-- uses: flight_file_values
SELECT file_name, position::INT AS position, name AS column_name, wanted_type IS NOT NULL AS known,
    CASE count(value)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(value AS BIGINT)) FILTER (regexp_full_match(value, '[+-]?\d+')) THEN 'bigint'
        WHEN count(*) FILTER (is_decimal) THEN 'double'
        WHEN count(*) FILTER (is_date) THEN 'date'
        ELSE 'string'
    END AS data_type,
    count(value) AS filled
FROM flight_file_values
GROUP BY ALL
