-- uses: usable_flights
SELECT DISTINCT * FROM usable_flights
