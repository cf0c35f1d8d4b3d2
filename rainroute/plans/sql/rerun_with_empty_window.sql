-- uses: publish_flight_schedules, dim_dates, dim_airports, route_day_weather
SELECT table_name, if(n > 0, 'staged', 'empty') AS first_status, 'empty' AS second_status, n AS staged_rows,
    n AS loaded_rows
FROM (
    SELECT 'flights' AS table_name, count(*) AS n FROM publish_flight_schedules
    UNION ALL
    SELECT 'dates', count(*) FROM dim_dates
    UNION ALL
    SELECT 'airports', count(*) FROM dim_airports
    WHERE length(faa) <= 3 AND coalesce(length(state), 0) <= 2
        AND [x FOR x IN [long, lat, elev] IF isfinite(x) AND abs(x) > 3.4028235e38] = []
    UNION ALL
    SELECT 'final_dataset', count(*) FROM route_day_weather
    WHERE length(origin) <= 3 AND length(dest) <= 3
        AND [x FOR x IN [sum_delays_arrival, sum_delays_weather, scheduled_el_time, actual_el_time, actual_vs_sch_time,
            sum_cancelled, sum_diverted] IF isfinite(x) AND abs(x) > 3.4028235e38] = []
)
