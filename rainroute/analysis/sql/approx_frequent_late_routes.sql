-- uses: clean_flights
SELECT origin, dest, count(*) AS late_flights, (sum(count(*)) OVER ())::BIGINT AS total_late
FROM clean_flights
WHERE arr_delay > 30
GROUP BY origin, dest
QUALIFY late_flights * 1000 >= total_late * 2
