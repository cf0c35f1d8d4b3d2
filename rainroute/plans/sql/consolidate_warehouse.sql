-- uses: accepted_lines, resume_interrupted_load
SELECT * EXCLUDE (run_id, group_rows), run_id, group_rows
FROM (
    SELECT target_table AS table_name, v[1] AS carrier, v[2]::INT AS fl_num, v[3] AS origin, v[4] AS dest,
        v[5]::INT AS crs_dep_time, v[6]::INT AS crs_arr_time, v[7]::INT AS weekday,
        min(v[8]::DATE) AS first_flight_in_ds, max(v[9]::DATE) AS last_flight_in_ds,
        max(run_id) AS run_id, count(*) AS group_rows
    FROM accepted_lines WHERE target_table = 'flights' GROUP BY ALL
    UNION ALL BY NAME
    SELECT target_table AS table_name, v[1]::DATE AS fl_date, v[2]::INT AS year, v[3]::INT AS month, v[4]::INT AS day,
        v[5]::INT AS week_of_year, v[6]::INT AS day_of_week, max(run_id) AS run_id, count(*) AS group_rows
    FROM accepted_lines WHERE target_table = 'dates' GROUP BY ALL
    UNION ALL BY NAME
    SELECT target_table AS table_name, v[1] AS name, v[2] AS faa, v[3] AS state, v[4]::FLOAT AS long,
        v[5]::FLOAT AS lat, v[6]::FLOAT AS elev, max(run_id) AS run_id, count(*) AS group_rows
    FROM accepted_lines WHERE target_table = 'airports' GROUP BY ALL
    UNION ALL BY NAME
    SELECT DISTINCT 'final_dataset' AS table_name, *, count(*) OVER route_day AS group_rows
    FROM resume_interrupted_load
    WINDOW route_day AS (PARTITION BY fl_date, origin, dest)
    QUALIFY run_id = max(run_id) OVER route_day
)
