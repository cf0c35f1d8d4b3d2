-- uses: clean_flights
SELECT DISTINCT op_carrier, origin, dest FROM clean_flights
