-- uses: archived_stations
SELECT uid, faa FROM archived_stations
