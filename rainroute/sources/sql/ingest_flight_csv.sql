-- uses: flight_file_values
SELECT file_name, v['fl_date']::DATE AS fl_date, v['op_carrier'] AS op_carrier,
    v['op_carrier_fl_num']::DOUBLE::INT AS op_carrier_fl_num, v['origin'] AS origin, v['dest'] AS dest,
    v['crs_dep_time']::DOUBLE::INT AS crs_dep_time, v['crs_arr_time']::DOUBLE::INT AS crs_arr_time,
    v['arr_delay']::DOUBLE AS arr_delay, v['cancelled']::DOUBLE AS cancelled,
    v['cancellation_code'] AS cancellation_code, v['diverted']::DOUBLE AS diverted,
    v['crs_elapsed_time']::DOUBLE AS crs_elapsed_time, v['actual_elapsed_time']::DOUBLE AS actual_elapsed_time,
    v['weather_delay']::DOUBLE AS weather_delay, v['dep_delay']::DOUBLE AS dep_delay, v['distance']::DOUBLE AS distance,
    v['carrier_delay']::DOUBLE AS carrier_delay, v['nas_delay']::DOUBLE AS nas_delay,
    v['security_delay']::DOUBLE AS security_delay, v['late_aircraft_delay']::DOUBLE AS late_aircraft_delay, other_fields
FROM (
    SELECT file_name, line_no, map(list(name), list(value)) AS v,
        string_agg(name || '=' || value, ';' ORDER BY name || '=' || value) FILTER (wanted_type IS NULL) AS other_fields
    FROM flight_file_values
    WHERE is_data AND is_first
    GROUP BY file_name, line_no
    HAVING bool_and(fits)
)
