-- uses: route_day_weather
SELECT *, CASE WHEN fl_date <= '2017-11-27' THEN 0 WHEN fl_date = '2017-11-28' THEN 1 ELSE 3 END AS run_no
FROM route_day_weather
