-- uses: station_observations, airport_codes
SELECT DISTINCT name, faa, state, long, lat, elev
FROM station_observations
WHERE date BETWEEN '2016-12-01' AND '2017-11-30' AND faa IN (SELECT code FROM airport_codes)
