-- uses: flight_weather
SELECT op_carrier,
    CASE WHEN inches IS NULL THEN 'unknown' WHEN inches <= 0 THEN 'dry' WHEN inches < 0.1 THEN 'light'
        WHEN inches < 0.5 THEN 'moderate' ELSE 'heavy' END AS band,
    count(*) AS flights,
    count(*) FILTER (cancelled = 1 AND cancellation_code = 'A') AS code_a,
    count(*) FILTER (cancelled = 1 AND cancellation_code = 'B') AS code_b,
    count(*) FILTER (cancelled = 1 AND cancellation_code = 'C') AS code_c,
    count(*) FILTER (cancelled = 1 AND cancellation_code = 'D') AS code_d,
    count(*) FILTER (cancelled = 1) - code_a - code_b - code_c - code_d AS code_other,
    count(*) FILTER (cancelled = 1) / flights AS cancel_share
FROM (SELECT *, greatest(pcpn_dep, pcpn_arr) AS inches FROM flight_weather)
GROUP BY 1, 2
