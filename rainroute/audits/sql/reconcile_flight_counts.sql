-- uses: daily_precipitation
WITH copies AS (
    SELECT *, unnest(range(n)) AS copy FROM (SELECT *, count(*) AS n FROM flight_records GROUP BY ALL)
), outcomes AS (
    SELECT CASE
        WHEN fl_date IS NULL OR origin IS NULL OR dest IS NULL THEN 'missing_key'
        WHEN fl_date NOT BETWEEN '2016-12-01' AND '2017-11-30' THEN 'outside_window'
        WHEN copy > 0 THEN 'duplicate'
        WHEN NOT EXISTS (FROM daily_precipitation WHERE faa = origin AND date = fl_date) THEN 'no_origin_weather'
        WHEN NOT EXISTS (FROM daily_precipitation WHERE faa = dest AND date = fl_date) THEN 'no_dest_weather'
        WHEN op_carrier_fl_num IS NULL THEN 'no_flight_number'
        ELSE 'counted' END AS fate
    FROM copies
)
SELECT outcome, count(fate) AS row_count
FROM unnest(['missing_key', 'outside_window', 'duplicate', 'no_origin_weather', 'no_dest_weather', 'no_flight_number',
    'counted']) AS names(outcome)
LEFT JOIN outcomes ON fate = outcome
GROUP BY outcome
