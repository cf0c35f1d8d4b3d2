-- uses: parsed_responses
SELECT request_id, sids,
    [s.meta.uid FOR s IN stations] AS uid,
    [s.meta.name FOR s IN stations] AS name,
    [s.meta.state FOR s IN stations] AS state,
    [s.meta.ll FOR s IN stations] AS ll,
    [s.meta.elev FOR s IN stations] AS elev,
    [s.meta.sids FOR s IN stations] AS body_data_meta_sids,
    [s.data FOR s IN stations] AS data
FROM parsed_responses
