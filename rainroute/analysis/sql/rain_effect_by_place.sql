-- uses: route_day_weather, current_airports
SELECT (floor(long / 5) * 5)::INT AS long_cell, (floor(lat / 5) * 5)::INT AS lat_cell,
    CASE WHEN elev < 1000 THEN 'low' WHEN elev >= 1000 THEN 'high' ELSE 'unknown' END AS elevation,
    count(DISTINCT origin) AS airports,
    sum(if(pcpn_dep > 0, qty_flights, 0))::BIGINT AS wet_flights,
    sum(if(pcpn_dep > 0, 0, qty_flights))::BIGINT AS dry_flights,
    sum(if(pcpn_dep > 0, delays_above_30, 0)) / nullif(wet_flights, 0) AS wet_late_share,
    sum(if(pcpn_dep > 0, 0, delays_above_30)) / nullif(dry_flights, 0) AS dry_late_share,
    sum(if(pcpn_dep > 0, count_weather_canc, 0)) / nullif(wet_flights, 0) AS wet_cancel_share
FROM route_day_weather JOIN current_airports ON faa = origin
WHERE pcpn_dep IS NOT NULL
GROUP BY 1, 2, 3
