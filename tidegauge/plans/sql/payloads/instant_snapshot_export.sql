SELECT response_id, expr, strftime(fetched_at, '%Y%m%d%H%M%S') AS snapshot_key, len(entries)::INT AS series_count,
       coalesce(list_sum([len(json_keys(entry, '$.metric')) FOR entry IN entries]), 0)::INT AS label_count,
       list_sum([number FOR number IN try_cast(texts AS DOUBLE[]) IF isfinite(number)]) AS value_sum
FROM (
    SELECT *, json_extract(doc, '$.data.result[*]') AS entries,
           json_extract_string(doc, '$.data.result[*].value[1]') AS texts
    FROM (SELECT *, ${json_document} AS doc FROM query_responses) WHERE query_kind = 'instant' AND doc IS NOT NULL
)
