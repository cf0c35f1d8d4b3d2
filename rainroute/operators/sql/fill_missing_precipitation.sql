-- uses: current_airports, window_days, daily_precipitation, nearest_gauges, archived_amounts
SELECT faa, date, coalesce(own.pcpn, estimate) AS pcpn,
    CASE WHEN own.pcpn IS NOT NULL THEN 'own' WHEN used > 0 THEN 'gauges' ELSE 'none' END AS source,
    if(own.pcpn IS NULL, coalesce(used, 0), 0)::INT AS gauges
FROM current_airports CROSS JOIN window_days
LEFT JOIN daily_precipitation AS own USING (faa, date)
LEFT JOIN (
    SELECT faa, date, count(*) AS used,
        sum(inches / pow(greatest(distance_km, 1), 2)) / sum(1 / pow(greatest(distance_km, 1), 2)) AS estimate
    FROM nearest_gauges JOIN archived_amounts USING (uid)
    WHERE inches IS NOT NULL
    GROUP BY ALL
) USING (faa, date)
