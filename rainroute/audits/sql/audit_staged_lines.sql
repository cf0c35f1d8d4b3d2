-- uses: staged_fields, warehouse_columns
SELECT file_name, line_no, run_id, target_table, reason,
    if(reason IN ('unknown_table', 'field_count'), NULL, column_name) AS column_name
FROM (
    SELECT *, fields[position] AS value, CASE
        WHEN table_name IS NULL THEN 'unknown_table'
        WHEN len(fields) IS DISTINCT FROM width THEN 'field_count'
        WHEN value = '' THEN NULL
        WHEN length(value) > try_cast(regexp_extract(data_type, '\d+') AS INT) THEN 'too_long'
        WHEN data_type = 'date' AND NOT (regexp_full_match(value, '\d{4}-\d\d-\d\d') AND value >= '0001'
            AND try_cast(value AS DATE) IS NOT NULL) THEN 'bad_date'
        WHEN data_type = 'int' AND NOT (regexp_full_match(value, '[+-]?\d+')
            AND try_cast(value AS INT) IS NOT NULL) THEN 'bad_int'
        WHEN data_type = 'float' AND NOT (regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(value AS FLOAT)) IS TRUE) THEN 'bad_float'
        END AS reason
    FROM staged_fields LEFT JOIN warehouse_columns ON table_name = target_table
)
WHERE reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY position) = 1
