-- uses: listed_stations
SELECT request_id, entry, uid, faa FROM listed_stations WHERE uid IS NOT NULL AND faa IS NOT NULL
