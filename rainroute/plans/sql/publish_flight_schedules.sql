-- uses: dim_flights
SELECT * REPLACE (nullif(carrier, '') AS carrier, nullif(origin, '') AS origin, nullif(dest, '') AS dest)
FROM dim_flights
WHERE coalesce(length(carrier), 0) <= 2 AND length(origin) <= 3 AND length(dest) <= 3
