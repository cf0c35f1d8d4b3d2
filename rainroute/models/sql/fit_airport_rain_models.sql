-- uses: flight_weather
SELECT origin, flights, mean_y - b_dep * mean_dep - b_arr * mean_arr AS intercept, b_dep AS per_inch_dep,
    b_arr AS per_inch_arr, if(delays > 1, (b_dep * dep_y + b_arr * arr_y) / var_y, NULL) AS r2
FROM (
    SELECT origin, count(*) AS flights, count(DISTINCT arr_delay) AS delays, var_pop(arr_delay) AS var_y,
        avg(arr_delay) AS mean_y, avg(pcpn_dep) AS mean_dep, avg(pcpn_arr) AS mean_arr,
        covar_pop(pcpn_dep, arr_delay) AS dep_y, covar_pop(pcpn_arr, arr_delay) AS arr_y,
        if(count(DISTINCT pcpn_dep) > 1 AND count(DISTINCT pcpn_arr) > 1 AND abs(corr(pcpn_dep, pcpn_arr)) <= 0.999,
            1 - pow(corr(pcpn_dep, pcpn_arr), 2), NULL) AS independent,
        (dep_y - regr_slope(pcpn_dep, pcpn_arr) * arr_y) / (var_pop(pcpn_dep) * independent) AS b_dep,
        (arr_y - regr_slope(pcpn_arr, pcpn_dep) * dep_y) / (var_pop(pcpn_arr) * independent) AS b_arr
    FROM flight_weather
    WHERE arr_delay IS NOT NULL AND pcpn_dep IS NOT NULL AND pcpn_arr IS NOT NULL
    GROUP BY origin
)
WHERE flights >= 30
