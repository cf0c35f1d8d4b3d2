-- uses: flight_weather
SELECT if(crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60, crs_dep_time // 100 % 24, NULL) AS dep_hour,
    rain, count(*) AS flights, avg(dep_delay) AS mean_dep_delay, avg(arr_delay) AS mean_arr_delay,
    count(*) FILTER (arr_delay > 30) / count(*) AS late_share
FROM flight_weather
GROUP BY ALL
