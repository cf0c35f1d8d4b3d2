-- uses: route_day_weather
WITH days AS (
    SELECT *, sum_delays_arrival / qty_flights AS delay_per_flight
    FROM route_day_weather
    WHERE qty_flights > 0 AND sum_delays_arrival IS NOT NULL
), medians AS (
    SELECT origin, dest, median(delay_per_flight) AS route_median FROM days GROUP BY ALL HAVING count(*) >= 20
), spreads AS (
    SELECT origin, dest, route_median, median(abs(delay_per_flight - route_median)) AS spread
    FROM days JOIN medians USING (origin, dest)
    GROUP BY ALL
)
SELECT fl_date, origin, dest, delay_per_flight, route_median,
    0.6745 * (delay_per_flight - route_median) / spread AS score,
    CASE WHEN pcpn_dep > 0 OR pcpn_arr > 0 THEN 'wet' WHEN pcpn_dep IS NULL OR pcpn_arr IS NULL THEN 'unknown'
        ELSE 'dry' END AS rain
FROM days JOIN spreads USING (origin, dest)
WHERE spread <> 0 AND score > 10
