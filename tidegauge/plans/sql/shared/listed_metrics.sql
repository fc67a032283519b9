SELECT DISTINCT * FROM (
    SELECT * EXCLUDE (body, http_status), unnest(json_extract_string(${json_document}, '$.data[*]')) AS metric
    FROM name_responses
)
