-- uses: clean_flights, daily_precipitation
WITH offsets AS (
    SELECT i::INT AS offset_days FROM range(-3, 4) AS steps(i)
), pairs AS (
    FROM offsets CROSS JOIN daily_precipitation JOIN clean_flights ON origin = faa AND fl_date = date + offset_days
    WHERE pcpn >= 1
)
SELECT offset_days, count(DISTINCT faa || date) AS events, count(faa) AS flights, avg(arr_delay) AS mean_delay,
    count(*) FILTER (arr_delay > 30) / nullif(flights, 0) AS late_share,
    count(*) FILTER (cancelled = 1) / nullif(flights, 0) AS cancel_share
FROM offsets LEFT JOIN pairs USING (offset_days)
GROUP BY offset_days
