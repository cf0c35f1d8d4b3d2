-- uses: listed_stations
SELECT request_id, entry, uid, name FROM listed_stations
