-- uses: route_day_weather
SELECT
    CASE WHEN pcpn_dep IS NULL THEN 'unknown' WHEN pcpn_dep <= 0 THEN 'dry' WHEN pcpn_dep < 0.1 THEN 'light'
        WHEN pcpn_dep < 0.5 THEN 'moderate' ELSE 'heavy' END AS dep_band,
    CASE WHEN pcpn_arr IS NULL THEN 'unknown' WHEN pcpn_arr <= 0 THEN 'dry' WHEN pcpn_arr < 0.1 THEN 'light'
        WHEN pcpn_arr < 0.5 THEN 'moderate' ELSE 'heavy' END AS arr_band,
    count(*) AS route_days, sum(qty_flights)::BIGINT AS flights,
    sum(sum_delays_arrival) / nullif(flights, 0) AS delay_per_flight,
    sum(delays_above_30) / nullif(flights, 0) AS late_share,
    sum(count_weather_canc) / nullif(flights, 0) AS weather_cancel_share,
    sum(sum_diverted) / nullif(flights, 0) AS diverted_share
FROM route_day_weather
GROUP BY 1, 2
