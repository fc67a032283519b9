WITH counts AS (
    SELECT datasource_uid, metric AS prefix, count(*) AS points,
           count(*) FILTER (value NOT BETWEEN lower_bound AND upper_bound) AS anomalies,
           max(ts) FILTER (value NOT BETWEEN lower_bound AND upper_bound) AS last_anomaly_ts
    FROM metric_points JOIN ${metric_fences} USING (metric) WHERE isfinite(value) GROUP BY ALL
)
SELECT DISTINCT dashboard_id, panel_pos, datasource_uid, prefix, coalesce(points, 0) AS points,
       coalesce(anomalies, 0) AS anomalies, last_anomaly_ts
FROM ${dashboard_targets} LEFT JOIN counts USING (datasource_uid, prefix)
WHERE expr <> '' AND datasource_uid IS NOT NULL
