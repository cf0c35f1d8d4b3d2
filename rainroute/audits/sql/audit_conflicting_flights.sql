-- uses: clean_flights
SELECT fl_date, op_carrier, op_carrier_fl_num, origin, dest, crs_dep_time, versions,
    string_agg(name, ',' ORDER BY name) AS differing_columns
FROM (
    SELECT fl_date, op_carrier, op_carrier_fl_num, origin, dest, crs_dep_time, count(*) AS versions,
        count(DISTINCT [COLUMNS(* EXCLUDE (fl_date, op_carrier, op_carrier_fl_num, origin, dest, crs_dep_time))])
    FROM clean_flights
    WHERE op_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL
    GROUP BY ALL
) UNPIVOT (variants FOR name IN (
    COLUMNS(* EXCLUDE (fl_date, op_carrier, op_carrier_fl_num, origin, dest, crs_dep_time, versions))))
WHERE variants > 1
GROUP BY ALL
