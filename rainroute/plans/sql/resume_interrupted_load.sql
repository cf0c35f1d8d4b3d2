-- uses: accepted_lines
SELECT run_id, v[1]::DATE AS fl_date, v[2] AS origin, v[3] AS dest, v[4]::FLOAT AS sum_delays_arrival,
    v[5]::FLOAT AS sum_delays_weather, v[6]::INT AS qty_flights, v[7]::FLOAT AS scheduled_el_time,
    v[8]::FLOAT AS actual_el_time, v[9]::FLOAT AS actual_vs_sch_time, v[10]::FLOAT AS sum_cancelled,
    v[11]::FLOAT AS sum_diverted, v[12]::FLOAT AS delays_above_30, v[13]::FLOAT AS delays_above_15perc,
    v[14]::FLOAT AS count_weather_canc, v[15]::FLOAT AS pcpn_dep, v[16]::FLOAT AS pcpn_arr
FROM accepted_lines
WHERE target_table = 'final_dataset'
