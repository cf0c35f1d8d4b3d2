-- uses: flight_weather
WITH pairs AS (
    FROM unnest(['pcpn_dep', 'pcpn_arr']) AS r(rain_column), unnest(['dep_delay', 'arr_delay']) AS d(delay_column)
), ranked AS (
    SELECT rain_column, delay_column,
        rank() OVER (PARTITION BY rain_column, delay_column ORDER BY x)
            + (count(*) OVER (PARTITION BY rain_column, delay_column, x) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY rain_column, delay_column ORDER BY y)
            + (count(*) OVER (PARTITION BY rain_column, delay_column, y) - 1) / 2 AS y_rank
    FROM (
        SELECT pairs.*, if(rain_column = 'pcpn_dep', pcpn_dep, pcpn_arr) AS x,
            if(delay_column = 'dep_delay', dep_delay, arr_delay) AS y
        FROM pairs, flight_weather
    )
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT rain_column, delay_column, count(x_rank) AS flights,
    if(count(DISTINCT x_rank) > 1 AND count(DISTINCT y_rank) > 1, corr(x_rank, y_rank), NULL) AS rho
FROM pairs LEFT JOIN ranked USING (rain_column, delay_column)
GROUP BY ALL
