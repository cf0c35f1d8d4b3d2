-- uses: ingest_flight_csv, daily_precipitation
SELECT fl_date, origin, dest,
    sum(arr_delay)::FLOAT AS sum_delays_arrival,
    sum(weather_delay)::FLOAT AS sum_delays_weather,
    count(op_carrier_fl_num)::INT AS qty_flights,
    sum(crs_elapsed_time)::FLOAT AS scheduled_el_time,
    sum(actual_elapsed_time)::FLOAT AS actual_el_time,
    (sum(actual_elapsed_time) / nullif(sum(crs_elapsed_time), 0))::FLOAT AS actual_vs_sch_time,
    sum(cancelled)::FLOAT AS sum_cancelled,
    sum(diverted)::FLOAT AS sum_diverted,
    (count(*) FILTER (arr_delay > 30))::FLOAT AS delays_above_30,
    (count(*) FILTER (actual_elapsed_time / nullif(crs_elapsed_time, 0) > 1.15))::FLOAT AS delays_above_15perc,
    (count(*) FILTER (cancellation_code = 'B'))::FLOAT AS count_weather_canc,
    dep.pcpn::FLOAT AS pcpn_dep,
    arr.pcpn::FLOAT AS pcpn_arr
FROM (SELECT DISTINCT * EXCLUDE file_name FROM ingest_flight_csv WHERE fl_date BETWEEN '2016-12-01' AND '2017-11-30')
JOIN daily_precipitation AS dep ON dep.faa = origin AND dep.date = fl_date
JOIN daily_precipitation AS arr ON arr.faa = dest AND arr.date = fl_date
WHERE length(origin) <= 3 AND length(dest) <= 3
GROUP BY ALL
