-- uses: usable_flights
SELECT fl_date, op_carrier AS carrier, op_carrier_fl_num AS fl_num, origin, dest, crs_dep_time, crs_arr_time,
    (isodow(fl_date) - 1)::INT AS weekday
FROM usable_flights
