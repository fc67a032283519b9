SELECT metric, coalesce(service_name, '') AS service_name, count(*) AS points, count(*) FILTER (fenced) AS iqr_count,
       count(*) FILTER (seasonal) AS seasonal_count, count(*) FILTER (rolling) AS rolling_count,
       count(*) FILTER (fenced OR seasonal OR rolling) AS any_count,
       count(*) FILTER (fenced AND seasonal AND rolling) AS all_count
FROM (
    SELECT metric, service_name, point_id IN (SELECT point_id FROM ${iqr_anomalies}) AS fenced,
           point_id IN (SELECT point_id FROM ${seasonal_residual_anomalies} WHERE is_anomaly) AS seasonal,
           point_id IN (SELECT point_id FROM ${rolling_zscore_anomalies} WHERE is_anomaly) AS rolling
    FROM metric_points
)
GROUP BY ALL
