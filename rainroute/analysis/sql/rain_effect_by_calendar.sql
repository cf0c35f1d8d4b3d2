-- uses: flight_weather
SELECT month, day_of_week,
    count(*) FILTER (rain = 'wet') AS wet_flights, count(*) FILTER (rain = 'dry') AS dry_flights,
    avg(arr_delay) FILTER (rain = 'wet') AS wet_delay, avg(arr_delay) FILTER (rain = 'dry') AS dry_delay,
    avg((arr_delay > 30)::INT) FILTER (rain = 'wet') AS wet_late_share,
    avg((arr_delay > 30)::INT) FILTER (rain = 'dry') AS dry_late_share
FROM (SELECT *, month(fl_date)::INT AS month, (isodow(fl_date) - 1)::INT AS day_of_week FROM flight_weather)
WHERE rain <> 'unknown' AND arr_delay IS NOT NULL
GROUP BY CUBE (month, day_of_week)
