-- uses: flight_weather
SELECT op_carrier, count(*) AS flights, avg(arr_delay) AS mean_delay,
    if(count(DISTINCT arr_delay) > 1 AND count(DISTINCT pcpn_dep) > 1, corr(arr_delay, pcpn_dep), NULL) AS corr_dep,
    if(count(DISTINCT arr_delay) > 1 AND count(DISTINCT pcpn_arr) > 1, corr(arr_delay, pcpn_arr), NULL) AS corr_arr,
    if(count(DISTINCT pcpn_dep) > 1, regr_slope(arr_delay, pcpn_dep), NULL) AS minutes_per_inch
FROM flight_weather
WHERE arr_delay IS NOT NULL AND pcpn_dep IS NOT NULL AND pcpn_arr IS NOT NULL
GROUP BY ALL
