-- uses: station_observations
SELECT year, faa, count(*) AS row_count, count(DISTINCT uid) AS stations, count(pcpn) AS readings,
    min(date) AS first_date, max(date) AS last_date
FROM station_observations
GROUP BY ALL
