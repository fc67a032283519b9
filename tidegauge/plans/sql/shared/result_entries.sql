SELECT * EXCLUDE (entries), (entry -> 'metric')::MAP(VARCHAR, VARCHAR) AS all_labels
FROM (
    SELECT *, generate_subscripts(entries, 1)::INT AS result_pos, unnest(entries) AS entry
    FROM (
        SELECT response_id, query_kind, json_extract(${json_document}, '$.data.result[*]') AS entries
        FROM query_responses WHERE json_extract_string(${json_document}, '$.status') = 'success'
    )
)
