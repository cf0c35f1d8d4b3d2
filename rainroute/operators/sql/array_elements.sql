-- uses: archived_stations
SELECT uid, long, lat FROM archived_stations
