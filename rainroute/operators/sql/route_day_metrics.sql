-- uses: clean_flights
SELECT fl_date, origin, dest,
    sum(arr_delay) AS sum_delays_arrival,
    sum(weather_delay) AS sum_delays_weather,
    count(op_carrier_fl_num) AS qty_flights,
    sum(crs_elapsed_time) AS scheduled_el_time,
    sum(actual_elapsed_time) AS actual_el_time,
    actual_el_time / nullif(scheduled_el_time, 0) AS actual_vs_sch_time,
    sum(cancelled) AS sum_cancelled,
    sum(diverted) AS sum_diverted,
    count(*) FILTER (arr_delay > 30) AS delays_above_30,
    count(*) FILTER (actual_elapsed_time / nullif(crs_elapsed_time, 0) > 1.15) AS delays_above_15perc,
    count(*) FILTER (cancellation_code = 'B') AS count_weather_canc
FROM clean_flights
GROUP BY fl_date, origin, dest
