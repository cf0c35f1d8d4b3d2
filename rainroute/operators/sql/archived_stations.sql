-- uses: flatten_structs
SELECT *, ll[1] AS long, ll[2] AS lat,
    regexp_extract(list_filter(sids, lambda sid: regexp_full_match(sid, '\w+\s+3'))[1], '\w+') AS faa,
    coalesce(list_aggregate(sids, 'string_agg', ', '), '') AS sids_string
FROM flatten_structs
