-- uses: archived_stations, airport_codes
SELECT uid, name, faa FROM archived_stations WHERE faa IN (SELECT code FROM airport_codes)
