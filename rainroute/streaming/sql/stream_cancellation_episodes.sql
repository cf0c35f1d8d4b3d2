-- uses: clean_flights
WITH timed AS (
    SELECT origin, op_carrier, fl_date + to_minutes(crs_dep_time // 100 * 60 + crs_dep_time % 100) AS moment
    FROM clean_flights
    WHERE cancellation_code = 'B' AND crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60
), marked AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY origin ORDER BY moment) > INTERVAL 6 HOURS AS opens FROM timed
)
SELECT origin, min(moment) AS first_time, max(moment) AS last_time, count(*) AS cancellations,
    count(DISTINCT op_carrier) AS carriers
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY origin ORDER BY moment) AS episode FROM marked)
GROUP BY origin, episode
