-- uses: clean_flights, airport_codes, current_airports
SELECT code,
    (SELECT count(*) FROM clean_flights WHERE code IN (origin, dest)) AS flights,
    (SELECT faa FROM current_airports WHERE faa = upper(trim(code, ' '))) AS likely_code
FROM airport_codes
WHERE code NOT IN (SELECT faa FROM current_airports)
