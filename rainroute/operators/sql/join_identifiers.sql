-- uses: archived_stations
SELECT uid, sids_string FROM archived_stations
