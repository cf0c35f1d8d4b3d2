-- uses: clean_flights
SELECT op_carrier, rule, count(*) AS flights
FROM (
    SELECT op_carrier,
        cancelled = 0 AND cancellation_code IS NOT NULL AS code_without_cancel,
        cancelled = 1 AND cancellation_code IS NULL AS cancel_without_code,
        cancellation_code NOT IN ('A', 'B', 'C', 'D') AS unknown_code,
        crs_elapsed_time <= 0 AS bad_duration,
        crs_dep_time NOT BETWEEN 0 AND 2400 OR crs_dep_time % 100 >= 60
            OR crs_arr_time NOT BETWEEN 0 AND 2400 OR crs_arr_time % 100 >= 60 AS bad_clock,
        NOT (regexp_full_match(origin, '[A-Z0-9]{3}') AND regexp_full_match(dest, '[A-Z0-9]{3}')) AS bad_airport,
        abs(carrier_delay + weather_delay + nas_delay + security_delay + late_aircraft_delay - arr_delay) > 0.5
            AS cause_mismatch
    FROM clean_flights
) UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE op_carrier)))
WHERE broken
GROUP BY ALL
