WITH answers AS (
    SELECT dashboard_id, expr, response_id,
           CASE WHEN json_extract_string(${json_document}, '$.status') = 'success' THEN 'ok' ELSE 'failed' END AS state
    FROM query_responses WHERE query_kind = 'range'
    QUALIFY response_id = max(response_id) OVER (PARTITION BY dashboard_id, expr)
), points AS (
    SELECT response_id, ${label_text} AS labels, ts, value
    FROM (SELECT * REPLACE (all_labels AS label_map) FROM ${result_points})
)
SELECT dashboard_id, panel_pos, target_pos, expr, coalesce(state, 'unanswered') AS state, labels, ts, value
FROM ${dashboard_targets} LEFT JOIN answers USING (dashboard_id, expr) LEFT JOIN points USING (response_id)
WHERE expr <> ''
