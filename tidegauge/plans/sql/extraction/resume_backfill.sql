WITH answers AS (
    SELECT run_id, metric, response_id, http_status, ${json_document} IS NOT NULL AS is_good,
           row_number() OVER (PARTITION BY run_id, metric ORDER BY response_id) AS attempt
    FROM frame_responses
), final_answers AS (
    SELECT * FROM answers
    QUALIFY 1 = row_number() OVER (PARTITION BY run_id, metric ORDER BY is_good DESC, if(is_good, attempt, -attempt))
)
SELECT run_id, metric, datasource_uid,
       CASE WHEN is_good THEN 'done' WHEN NOT is_good THEN 'failed' ELSE 'unanswered' END AS state,
       coalesce(attempt, 0)::INT AS attempts, response_id, http_status
FROM ${listed_metrics} LEFT JOIN final_answers USING (run_id, metric)
