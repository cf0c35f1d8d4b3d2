-- uses: clean_flights, daily_precipitation
SELECT airport, fl_date, count(*) FILTER (leaves) AS departures, count(*) FILTER (NOT leaves) AS arrivals,
    avg(dep_delay) FILTER (leaves) AS mean_dep_delay, avg(arr_delay) FILTER (NOT leaves) AS mean_arr_delay,
    count(*) FILTER (leaves AND cancellation_code = 'B') AS weather_cancellations,
    count(DISTINCT dest) FILTER (leaves) AS destinations, any_value(pcpn) AS pcpn
FROM (SELECT *, unnest([origin, dest]) AS airport, unnest([true, false]) AS leaves FROM clean_flights)
LEFT JOIN daily_precipitation ON faa = airport AND date = fl_date
GROUP BY ALL
