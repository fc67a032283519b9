WITH fetches AS (
    SELECT 'dashboard_docs' AS source_table, dashboard_id AS fetch_id, http_status, body FROM dashboard_docs
    UNION ALL SELECT 'name_responses', run_id, http_status, body FROM name_responses
    UNION ALL SELECT 'frame_responses', response_id, http_status, body FROM frame_responses
    UNION ALL SELECT 'query_responses', response_id, http_status, body FROM query_responses
)
SELECT source_table, fetch_id, http_status,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN doc IS NULL THEN 'not_json'
            WHEN CASE source_table WHEN 'dashboard_docs' THEN json_type(doc, '$.dashboard') = 'OBJECT'
                                   WHEN 'frame_responses' THEN (doc ->> '$.results.A.error') IS NULL
                                   ELSE (doc ->> 'status') = 'success' END THEN 'ok'
            ELSE 'query_error' END AS verdict
FROM (SELECT *, ${json_document} AS doc FROM fetches)
