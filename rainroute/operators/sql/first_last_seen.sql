-- uses: clean_flights
SELECT origin, dest, min(fl_date) AS first_seen, max(fl_date) AS last_seen FROM clean_flights GROUP BY ALL
