-- uses: route_day_weather
SELECT airport, role, count(*) AS route_days,
    if(count(DISTINCT rain) FILTER (delay IS NOT NULL) > 1 AND count(DISTINCT delay) > 1, corr(rain, delay), NULL)
        AS corr_delay,
    if(count(DISTINCT rain) > 1 AND count(DISTINCT lost) > 1, corr(rain, lost), NULL) AS corr_cancel
FROM (
    SELECT unnest([origin, dest]) AS airport, unnest(['departure', 'arrival']) AS role,
        unnest([pcpn_dep, pcpn_arr]) AS rain, sum_delays_arrival / qty_flights AS delay,
        count_weather_canc / qty_flights AS lost
    FROM route_day_weather
    WHERE qty_flights > 0
)
WHERE rain IS NOT NULL
GROUP BY ALL
