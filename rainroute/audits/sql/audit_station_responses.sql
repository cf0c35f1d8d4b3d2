-- uses: parsed_responses, listed_stations
SELECT r.request_id,
    CASE WHEN body IS NULL THEN 'no_body' WHEN stations IS NULL THEN 'unusable' WHEN len(stations) = 0 THEN 'empty'
        ELSE 'ok' END AS status,
    coalesce(len(stations), 0)::INT AS entries,
    (SELECT count(*) FROM listed_stations AS s WHERE s.request_id = r.request_id AND faa IS NULL)::INT AS without_faa,
    (SELECT count(*) FROM listed_stations AS s
        WHERE s.request_id = r.request_id AND coalesce(len(data), 0) <> r.edate - r.sdate + 1)::INT AS wrong_length,
    (SELECT count(DISTINCT code) FROM unnest(string_split(r.sids, ',')) AS asked(code)
        WHERE code <> '' AND NOT EXISTS (FROM listed_stations AS s WHERE s.request_id = r.request_id AND faa = code)
    )::INT AS unanswered
FROM parsed_responses AS r
