SELECT * EXCLUDE document, CASE WHEN NOT EXISTS (
    FROM json_tree(document)
    WHERE type <> 'NULL' AND NOT list_contains(CASE regexp_replace(fullkey, '\d+\]', ']', 'g')
        WHEN '$' THEN ['OBJECT']
        WHEN '$.data' THEN ['ARRAY']
        WHEN '$.data[]' THEN ['OBJECT']
        WHEN '$.data[].data' THEN ['ARRAY']
        WHEN '$.data[].data[]' THEN ['ARRAY']
        WHEN '$.data[].meta' THEN ['OBJECT']
        WHEN '$.data[].meta.uid' THEN ['BIGINT', 'UBIGINT']
        WHEN '$.data[].meta.ll' THEN ['ARRAY']
        WHEN '$.data[].meta.ll[]' THEN ['BIGINT', 'UBIGINT', 'DOUBLE']
        WHEN '$.data[].meta.elev' THEN ['BIGINT', 'UBIGINT', 'DOUBLE']
        WHEN '$.data[].meta.sids' THEN ['ARRAY']
        ELSE [type] END, type)
        OR type IN ('OBJECT', 'ARRAY') AND regexp_replace(fullkey, '\d+\]', ']', 'g')
            IN ('$.data[].meta.name', '$.data[].meta.state', '$.data[].meta.sids[]', '$.data[].data[][]')
        OR type = 'DOUBLE' AND NOT isfinite(try_cast(atom::VARCHAR AS DOUBLE))
) THEN from_json(document, '{"data": [{
    "meta": {"uid": "BIGINT", "name": "VARCHAR", "state": "VARCHAR", "ll": ["DOUBLE"], "elev": "DOUBLE",
             "sids": ["VARCHAR"]},
    "data": [["VARCHAR"]]}]}').data END AS stations
FROM (SELECT *, if(json_valid(body), body, NULL) AS document FROM station_responses)
