-- uses: archived_stations, airport_codes
SELECT uid, sids_string, faa, long, lat, code IS NOT NULL AS has_flights
FROM archived_stations LEFT JOIN airport_codes ON code = faa
