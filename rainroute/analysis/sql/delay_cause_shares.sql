-- uses: flight_weather
SELECT *, minutes / nullif(sum(minutes) OVER (PARTITION BY op_carrier, rain), 0) AS share
FROM (
    SELECT op_carrier, rain, cause, sum(coalesce(delay, 0)) AS minutes, count(*) FILTER (delay > 0) AS flights
    FROM (
        SELECT op_carrier, rain, unnest(['carrier', 'weather', 'nas', 'security', 'late_aircraft']) AS cause,
            unnest([carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay]) AS delay
        FROM flight_weather
    )
    GROUP BY ALL
)
