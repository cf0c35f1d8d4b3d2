-- uses: clean_flights, stream_clean_flights, daily_precipitation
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
    count(*) FILTER (cancellation_code = 'B') AS count_weather_canc,
    dep.pcpn AS pcpn_dep,
    arr.pcpn AS pcpn_arr,
    count(*) FILTER (is_new) AS new_flights,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS action
FROM (
    SELECT *, false AS is_new FROM clean_flights
    UNION ALL SELECT *, true FROM (FROM stream_clean_flights EXCEPT FROM clean_flights)
)
JOIN daily_precipitation AS dep ON dep.faa = origin AND dep.date = fl_date
JOIN daily_precipitation AS arr ON arr.faa = dest AND arr.date = fl_date
GROUP BY fl_date, origin, dest, dep.pcpn, arr.pcpn
