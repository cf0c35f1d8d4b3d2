-- uses: ingest_flight_csv, station_observations, run_full_etl
WITH arrivals AS (
    SELECT file_name, (1 + 3 * (row_number() OVER (ORDER BY file_name) - 1) // count(*) OVER ())::INT AS run_no
    FROM (SELECT DISTINCT file_name FROM flight_csv_lines WHERE ends_with(file_name, '.csv'))
), reports AS (
    FROM ingest_flight_csv JOIN arrivals USING (file_name)
    WHERE fl_date BETWEEN '2016-12-01' AND '2017-11-30' AND origin IS NOT NULL AND dest IS NOT NULL
), descriptions AS (
    SELECT name, faa, state, long, lat, elev, min(run_no) AS run_no
    FROM station_observations JOIN (SELECT DISTINCT unnest([origin, dest]) AS faa, run_no FROM reports) USING (faa)
    WHERE date BETWEEN '2016-12-01' AND '2017-11-30' AND length(faa) <= 3 AND coalesce(length(state), 0) <= 2
    GROUP BY ALL
)
SELECT * EXCLUDE run_no, run_no
FROM (
    SELECT 'flights' AS table_name, op_carrier AS carrier, op_carrier_fl_num AS fl_num, origin, dest, crs_dep_time,
        crs_arr_time, (isodow(fl_date) - 1)::INT AS weekday, min(fl_date) AS first_flight_in_ds,
        max(fl_date) AS last_flight_in_ds, min(run_no) AS run_no
    FROM reports WHERE coalesce(length(op_carrier), 0) <= 2 AND length(origin) <= 3 AND length(dest) <= 3 GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'dates' AS table_name, fl_date, year(fl_date)::INT AS year, month(fl_date)::INT AS month,
        day(fl_date)::INT AS day, week(fl_date)::INT AS week_of_year, (isodow(fl_date) - 1)::INT AS day_of_week,
        min(run_no) AS run_no
    FROM reports GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'airports' AS table_name, nullif(name, '') AS name, faa, nullif(state, '') AS state, long::FLOAT AS long,
        lat::FLOAT AS lat, elev::FLOAT AS elev, run_no
    FROM descriptions
    UNION ALL BY NAME
    SELECT 'final_dataset' AS table_name, *
    FROM run_full_etl
    JOIN (SELECT fl_date, origin, dest, min(run_no) AS run_no FROM reports GROUP BY ALL) USING (fl_date, origin, dest)
)
