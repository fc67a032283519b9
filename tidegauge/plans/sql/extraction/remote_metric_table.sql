SELECT datasource_uid, metric, labels, ts, value
FROM ${upsert_metric_points}
WHERE metric = 'calls_total' AND ts BETWEEN '2025-03-02' AND '2025-03-16'
  AND datasource_uid IN (SELECT datasource_uid FROM datasources)
