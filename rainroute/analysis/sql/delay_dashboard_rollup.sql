-- uses: route_day_weather, current_airports
SELECT CASE grouping(month_start, state, origin) WHEN 0 THEN 'airport' WHEN 1 THEN 'state' WHEN 3 THEN 'month'
        ELSE 'all' END AS level,
    month_start, state, origin, count(*) AS route_days, count(*) FILTER (pcpn_dep > 0) AS wet_route_days,
    sum(qty_flights)::BIGINT AS flights, sum(delays_above_30)::BIGINT AS late_flights,
    sum(count_weather_canc)::BIGINT AS weather_cancellations, sum(sum_delays_weather) AS weather_minutes,
    sum(actual_el_time) / nullif(sum(scheduled_el_time), 0) AS actual_vs_sch_time
FROM (SELECT *, date_trunc('month', fl_date)::DATE AS month_start FROM route_day_weather)
LEFT JOIN current_airports ON faa = origin
GROUP BY ROLLUP (month_start, state, origin)
