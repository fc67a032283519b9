SELECT point_id, metric, series_id, ts, value, start_ts, end_ts,
       epoch_ms((epoch_ms(start_ts) + epoch_ms(end_ts)) // 2) AS mid_ts,
       score, label_height
FROM (SELECT *, 0.95 * max(value) OVER (PARTITION BY metric, series_id) AS label_height FROM ${points_with_nulls})
JOIN ${anomaly_intervals} USING (metric, series_id)
WHERE date_trunc('second', ts) BETWEEN start_ts AND end_ts
