-- uses: flight_weather
SELECT op_carrier, count(*) AS strata, sum(wet)::BIGINT AS wet_flights, sum(dry)::BIGINT AS dry_flights,
    sum(wet * wet_mean) / wet_flights AS wet_delay, sum(wet * dry_mean) / wet_flights AS matched_dry_delay,
    wet_delay - matched_dry_delay AS extra_minutes
FROM (
    SELECT op_carrier, count(*) FILTER (rain = 'wet') AS wet, count(*) FILTER (rain = 'dry') AS dry,
        avg(arr_delay) FILTER (rain = 'wet') AS wet_mean, avg(arr_delay) FILTER (rain = 'dry') AS dry_mean
    FROM flight_weather
    WHERE op_carrier IS NOT NULL AND crs_dep_time IS NOT NULL AND arr_delay IS NOT NULL
    GROUP BY op_carrier, origin, dest, crs_dep_time, isodow(fl_date)
)
WHERE wet > 0 AND dry > 0
GROUP BY op_carrier
