WITH kept AS (
    SELECT point_id, metric, series_id, ts, coalesce(interpolated, backward) AS value FROM ${fill_gaps}
    WHERE value IS NOT NULL
    QUALIFY point_id = min(point_id) OVER (PARTITION BY metric, series_id, ts)
), bands AS (
    SELECT metric, series_id, avg(value) AS mean, if(metric = 'calls_total', 3, 2) * stddev_samp(value) AS width
    FROM kept GROUP BY metric, series_id
)
SELECT kept.*, mean - width AS lower_bound, mean + width AS upper_bound,
       coalesce(abs(value - mean) - width > 1e-9, false) AS is_anomaly
FROM kept JOIN bands USING (metric, series_id)
