-- uses: flight_file_fields
SELECT *, CASE
        WHEN name = 'fl_date' THEN 'date'
        WHEN name IN ('op_carrier', 'origin', 'dest', 'cancellation_code') THEN 'string'
        WHEN name IN ('op_carrier_fl_num', 'crs_dep_time', 'crs_arr_time') THEN 'int'
        WHEN name IN ('arr_delay', 'cancelled', 'diverted', 'crs_elapsed_time', 'actual_elapsed_time', 'weather_delay',
            'dep_delay', 'distance', 'carrier_delay', 'nas_delay', 'security_delay', 'late_aircraft_delay')
            THEN 'double'
    END AS wanted_type,
    regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)') AS is_decimal,
    regexp_full_match(value, '\d{4}-\d\d-\d\d') AND value >= '0001' AND try_cast(value AS DATE) IS NOT NULL AS is_date,
    value IS NULL OR CASE wanted_type
        WHEN 'date' THEN is_date
        WHEN 'double' THEN is_decimal
        WHEN 'int' THEN is_decimal AND NOT regexp_matches(value, '\.\d*[1-9]')
            AND try_cast(value AS DOUBLE) BETWEEN -2147483648 AND 2147483647
        ELSE true
    END AS fits
FROM (
    SELECT file_name, line_no, line_text NOT IN ('', header) AS is_data, position, names[position] AS name,
        list_position(names, name) = position AS is_first,
        if(line_text = header, NULL, nullif(fields[position], '')) AS value
    FROM (SELECT *, generate_subscripts(names, 1) AS position FROM flight_file_fields WHERE len(fields) = len(names))
)
