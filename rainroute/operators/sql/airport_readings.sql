-- uses: listed_stations
SELECT * EXCLUDE (data, i), sdate + i::INT AS date, data[i + 1][1] AS pcpn
FROM (
    SELECT *, unnest(range(greatest(len(data), 1))) AS i FROM listed_stations WHERE uid IS NOT NULL AND faa IS NOT NULL
)
