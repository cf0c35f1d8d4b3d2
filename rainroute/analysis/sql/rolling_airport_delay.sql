-- uses: clean_flights, daily_precipitation
WITH spans AS (
    SELECT origin, fl_date, fl_date - back::INT AS day
    FROM (SELECT DISTINCT origin, fl_date FROM clean_flights), range(7) AS steps(back)
)
SELECT origin, fl_date, flights_7d, mean_delay_7d, late_share_7d, pcpn_7d
FROM (
    SELECT s.origin, s.fl_date, count(*) AS flights_7d, avg(arr_delay) AS mean_delay_7d,
        count(*) FILTER (arr_delay > 30) / count(*) AS late_share_7d
    FROM spans AS s JOIN clean_flights AS f ON f.origin = s.origin AND f.fl_date = day
    GROUP BY ALL
)
LEFT JOIN (
    SELECT origin, fl_date, sum(pcpn::DECIMAL(18, 2))::DOUBLE AS pcpn_7d
    FROM spans JOIN daily_precipitation ON faa = origin AND date = day
    GROUP BY ALL
) USING (origin, fl_date)
