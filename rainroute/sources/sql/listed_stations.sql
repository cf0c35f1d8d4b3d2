-- uses: parsed_responses
SELECT request_id, sdate, fetched_at, entry::INT AS entry, unnest(station.meta), station.data AS data,
    regexp_extract(list_filter(station.meta.sids, lambda sid: regexp_full_match(sid, '\w+\s+3'))[1], '\w+') AS faa,
    station.meta.ll[1] AS long, station.meta.ll[2] AS lat
FROM (
    SELECT request_id, sdate, fetched_at, generate_subscripts(stations, 1) - 1 AS entry, unnest(stations) AS station
    FROM parsed_responses
)
