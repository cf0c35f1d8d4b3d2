-- uses: route_day_weather, dim_dates, dim_airports, dim_flights
SELECT year, week_of_year, state, count(*) AS route_days, sum(qty_flights)::BIGINT AS qty_flights,
    sum(count_weather_canc)::BIGINT AS count_weather_canc, count(*) FILTER (pcpn_dep > 0) AS wet_route_days,
    sum(launched)::BIGINT AS new_schedules
FROM (
    SELECT *,
        (SELECT min(state) FROM dim_airports WHERE faa = f.origin) AS state,
        (SELECT count(*) FROM dim_flights AS s
            WHERE s.origin = f.origin AND s.dest = f.dest AND s.first_flight_in_ds = f.fl_date) AS launched
    FROM route_day_weather AS f JOIN dim_dates USING (fl_date)
)
GROUP BY ALL
