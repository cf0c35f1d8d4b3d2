WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM flight_records) UNPIVOT (text FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT column_name, text, if(column_type IN ('INTEGER', 'DOUBLE'), try_cast(text AS DOUBLE), NULL) AS number
    FROM (DESCRIBE flight_records) LEFT JOIN cells USING (column_name)
)
SELECT column_name, (SELECT count(*) FROM flight_records) - count(text) AS nulls, count(text) AS filled,
    count(DISTINCT number) + count(DISTINCT text) FILTER (number IS NULL) AS distinct_values,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM typed
GROUP BY column_name
