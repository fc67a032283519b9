WITH cuts AS (
    SELECT metric, quantile_cont(abs_error, 0.95) FILTER (split = 'test') AS test_cut,
           quantile_cont(abs_error, 0.95) FILTER (split = 'train') AS train_cut
    FROM ${one_step_errors} GROUP BY metric
)
SELECT * EXCLUDE (split), abs_error - test_cut > 1e-9 AS is_anomaly,
       coalesce(abs_error - train_cut > 1e-9, false) AS above_train_cut
FROM ${one_step_errors} JOIN cuts USING (metric) WHERE split = 'test'
