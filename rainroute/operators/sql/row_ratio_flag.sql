-- uses: clean_flights
SELECT fl_date, op_carrier, op_carrier_fl_num, origin, dest, crs_dep_time,
    if(arr_delay > 30, 1, 0) AS late,
    if(actual_elapsed_time / nullif(crs_elapsed_time, 0) > 1.15, 1, 0) AS overran,
    if(cancellation_code = 'B', 1, 0) AS weather_cancelled
FROM clean_flights
