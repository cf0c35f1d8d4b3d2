-- uses: archived_amounts
SELECT uid, date_trunc('month', date)::DATE AS month_start, count(*) AS days, count(inches) AS numeric_days,
    count(*) FILTER (inches > 0) AS wet_days, count(*) FILTER (pcpn = 'T') AS trace_days,
    sum(inches)::DOUBLE AS total_pcpn, max(inches)::DOUBLE AS max_pcpn,
    first(date ORDER BY inches DESC, date) FILTER (inches IS NOT NULL) AS wettest_date
FROM archived_amounts
GROUP BY ALL
