-- uses: listed_stations
SELECT faa, name, state, long, lat, elev, fetched_at
FROM listed_stations
WHERE uid IS NOT NULL AND faa IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY faa ORDER BY fetched_at DESC, request_id DESC, uid, entry DESC) = 1
