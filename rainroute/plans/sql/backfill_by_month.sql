-- uses: project_columns
SELECT carrier, fl_num, origin, dest, crs_dep_time, crs_arr_time, weekday, min(fl_date) AS first_flight_in_ds,
    max(fl_date) AS last_flight_in_ds, count(DISTINCT date_trunc('month', fl_date))::INT AS batches
FROM project_columns
GROUP BY ALL
