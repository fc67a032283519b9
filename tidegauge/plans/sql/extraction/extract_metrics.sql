WITH used AS (
    SELECT runs.datasource_uid, max(response_id) AS response_id
    FROM ${listed_metrics} runs JOIN frame_responses USING (run_id, metric)
    WHERE ${json_document} IS NOT NULL
      AND runs.datasource_uid IN (SELECT datasource_uid FROM ${dashboard_targets} WHERE expr <> '')
    GROUP BY runs.datasource_uid, run_id, metric
)
SELECT used.datasource_uid, metric, ts, value, labels FROM used JOIN ${flatten_frames} USING (response_id)
WHERE ref_id = 'A'
