-- uses: clean_flights
SELECT origin AS code FROM clean_flights UNION SELECT dest FROM clean_flights
