-- uses: current_airports, archived_stations
SELECT faa, (row_number() OVER (PARTITION BY faa ORDER BY distance_km, uid))::INT AS position, uid, distance_km
FROM (
    SELECT a.faa, s.uid, 2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians(s.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.long - a.long) / 2), 2)))) AS distance_km
    FROM current_airports AS a JOIN archived_stations AS s ON a.faa IS DISTINCT FROM s.faa
    WHERE abs(a.long) <= 180 AND abs(a.lat) <= 90 AND abs(s.long) <= 180 AND abs(s.lat) <= 90
)
WHERE distance_km <= 100
QUALIFY position <= 3
