-- uses: clean_flights, daily_precipitation
SELECT origin, lag_days::INT AS lag_days, count(*) AS days,
    if(count(DISTINCT pcpn) > 1 AND count(DISTINCT delay) > 1, corr(pcpn, delay), NULL) AS correlation
FROM (SELECT origin, fl_date, avg(arr_delay) AS delay FROM clean_flights GROUP BY ALL)
CROSS JOIN range(4) AS lags(lag_days)
JOIN daily_precipitation ON faa = origin AND date = fl_date - lag_days::INT
WHERE delay IS NOT NULL AND pcpn IS NOT NULL
GROUP BY ALL
