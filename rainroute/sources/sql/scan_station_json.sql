-- uses: listed_stations
SELECT request_id, entry AS position, uid, name, state, ll, elev, sids, data FROM listed_stations
