WITH spiked AS MATERIALIZED (
    SELECT * EXCLUDE (spike) REPLACE (value + coalesce(spike, 0) AS value), spike IS NOT NULL AS is_planted
    FROM metric_points JOIN (
        SELECT point_id,
               CASE WHEN pos % 97 = 96 AND min(value) OVER own < max(value) OVER own
                    THEN 5 * stddev_pop(value) OVER own END AS spike
        FROM ${valid_series} WINDOW own AS (PARTITION BY metric, series_id)
    ) USING (point_id)
), flags AS (
    WITH metric_points AS (SELECT * EXCLUDE (is_planted) FROM spiked)
    SELECT 'zscore_anomalies' AS detector, point_id FROM ${zscore_anomalies} WHERE is_anomaly
    UNION ALL SELECT 'iqr_anomalies', point_id FROM ${iqr_anomalies}
    UNION ALL SELECT 'sigma_band_anomalies', point_id FROM ${sigma_band_anomalies} WHERE is_anomaly
    UNION ALL SELECT 'seasonal_residual_anomalies', point_id FROM ${seasonal_residual_anomalies} WHERE is_anomaly
    UNION ALL SELECT 'rolling_zscore_anomalies', point_id FROM ${rolling_zscore_anomalies} WHERE is_anomaly
    UNION ALL SELECT 'anomaly_intervals', point_id FROM spiked JOIN ${anomaly_intervals} USING (metric, series_id)
              WHERE date_trunc('second', ts) BETWEEN start_ts AND end_ts
), cases AS (
    SELECT *, unnest(['zscore_anomalies', 'iqr_anomalies', 'sigma_band_anomalies', 'seasonal_residual_anomalies',
                      'rolling_zscore_anomalies', 'anomaly_intervals']) AS detector
    FROM spiked
)
SELECT metric, detector, count(*) AS points, count(*) FILTER (is_planted) AS planted,
       count(flags.point_id) FILTER (is_planted) AS found, count(flags.point_id) FILTER (NOT is_planted) AS other_flags,
       found / nullif(planted, 0) AS recall
FROM cases LEFT JOIN flags USING (detector, point_id)
GROUP BY metric, detector
