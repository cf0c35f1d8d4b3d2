-- uses: daily_precipitation, clean_flights
SELECT spells.*, count(origin) AS flights, count(*) FILTER (arr_delay > 30) AS late_flights,
    count(*) FILTER (cancellation_code = 'B') AS weather_cancellations
FROM (
    SELECT faa, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days,
        sum(pcpn::DECIMAL(18, 2))::DOUBLE AS total_pcpn
    FROM (
        SELECT *, date - (row_number() OVER (PARTITION BY faa ORDER BY date))::INT AS run
        FROM daily_precipitation
        WHERE pcpn > 0
    )
    GROUP BY faa, run
) AS spells
LEFT JOIN clean_flights ON origin = faa AND fl_date BETWEEN start_date AND end_date
GROUP BY ALL
