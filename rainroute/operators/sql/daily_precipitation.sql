-- uses: station_observations
SELECT faa, date, sum(inches)::DOUBLE AS pcpn, count(*) AS stations, count(inches) AS numeric_readings
FROM (
    SELECT faa, date,
        if(regexp_full_match(pcpn, ' *[+-]?(0*\d{1,7}(\.\d*)?|\.\d+) *'), try_cast(pcpn AS DECIMAL(10, 2)), NULL)
            AS inches
    FROM station_observations
)
GROUP BY ALL
