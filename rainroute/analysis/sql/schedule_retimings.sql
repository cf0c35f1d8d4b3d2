-- uses: clean_flights
SELECT op_carrier, op_carrier_fl_num, origin, dest, fl_date, lag(fl_date) OVER service AS previous_date,
    lag(new_time) OVER service AS old_time, new_time,
    ((new_time // 100 - old_time // 100) * 60 + new_time % 100 - old_time % 100 + 2160) % 1440 - 720 AS shift_minutes
FROM (
    SELECT op_carrier, op_carrier_fl_num, origin, dest, fl_date, min(crs_dep_time) AS new_time
    FROM clean_flights
    WHERE op_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL
        AND crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60
    GROUP BY ALL
)
WINDOW service AS (PARTITION BY op_carrier, op_carrier_fl_num, origin, dest ORDER BY fl_date)
QUALIFY old_time <> new_time
