-- uses: airport_codes, window_days, station_observations, clean_flights
WITH uncovered AS (
    SELECT code, date, date - (row_number() OVER (PARTITION BY code ORDER BY date))::INT AS run
    FROM airport_codes CROSS JOIN window_days AS w
    WHERE NOT EXISTS (FROM station_observations AS o WHERE faa = code AND o.date = w.date AND pcpn <> 'M')
), runs AS (
    SELECT code, min(date) AS sdate, max(date) AS edate, count(*)::INT AS days FROM uncovered GROUP BY code, run
)
SELECT *,
    (SELECT count(*) FROM clean_flights WHERE origin = code AND fl_date BETWEEN sdate AND edate)
    + (SELECT count(*) FROM clean_flights WHERE dest = code AND origin <> dest AND fl_date BETWEEN sdate AND edate)
        AS flights
FROM runs
