-- uses: route_day_metrics
SELECT month_start,
    (row_number() OVER (
        PARTITION BY month_start ORDER BY weather_minutes / flights DESC, flights DESC, origin, dest
    ))::INT AS position,
    origin, dest, flights, weather_minutes, weather_minutes / flights AS minutes_per_flight
FROM (
    SELECT date_trunc('month', fl_date)::DATE AS month_start, origin, dest, sum(qty_flights)::BIGINT AS flights,
        sum(coalesce(sum_delays_weather, 0)) AS weather_minutes
    FROM route_day_metrics
    GROUP BY ALL
)
WHERE flights >= 10
QUALIFY position <= 10
