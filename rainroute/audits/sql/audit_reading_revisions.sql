-- uses: airport_readings
SELECT (first_fetch::DATE - date)::INT AS age_days, count(*) AS readings,
    count(*) FILTER (requests > 1) AS fetched_again,
    count(*) FILTER (requests > 1 AND first_text IS DISTINCT FROM last_text) AS revised
FROM (
    SELECT date, min(fetched_at) AS first_fetch, count(DISTINCT request_id) AS requests,
        first(pcpn ORDER BY fetched_at, request_id, entry DESC) AS first_text,
        last(pcpn ORDER BY fetched_at, request_id, entry) AS last_text
    FROM airport_readings
    GROUP BY uid, date
)
GROUP BY ALL
