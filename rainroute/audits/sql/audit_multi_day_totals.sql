-- uses: station_observations
WITH RECURSIVE periods AS (
    SELECT uid, faa, date AS start_date, date AS end_date, pcpn[:-2]::DECIMAL(10, 2)::DOUBLE AS total_pcpn
    FROM station_observations
    WHERE regexp_full_match(pcpn, ' *[+-]?(0*\d{1,7}(\.\d*)?|\.\d+) *A')
    UNION ALL
    SELECT p.* REPLACE (o.date AS start_date)
    FROM periods AS p JOIN station_observations AS o ON o.uid = p.uid AND o.date = p.start_date - 1 AND o.pcpn = 'S'
)
SELECT uid, faa, min(start_date) AS start_date, end_date, count(*)::INT AS days, total_pcpn FROM periods GROUP BY ALL
