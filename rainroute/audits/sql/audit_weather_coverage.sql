-- uses: airport_codes, window_days, station_observations, daily_precipitation
SELECT code,
    (SELECT count(DISTINCT uid) FROM station_observations JOIN window_days USING (date) WHERE faa = code) AS stations,
    count(*) FILTER (numeric_readings > 0) AS numeric_days,
    count(*) FILTER (numeric_readings = 0 AND has_trace) AS trace_days,
    count(*) FILTER (numeric_readings = 0 AND NOT has_trace) AS unusable_days,
    count(*) FILTER (numeric_readings IS NULL) AS absent_days,
    count(*) FILTER (numeric_readings > 1) AS summed_days
FROM (
    SELECT code, numeric_readings,
        EXISTS (FROM station_observations AS o WHERE o.faa = code AND o.date = w.date AND o.pcpn = 'T') AS has_trace
    FROM airport_codes CROSS JOIN window_days AS w
    LEFT JOIN daily_precipitation AS p ON p.faa = code AND p.date = w.date
)
GROUP BY code
