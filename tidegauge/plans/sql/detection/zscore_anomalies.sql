SELECT point_id, metric, series_id, ts, value,
       CASE WHEN min(value) OVER pool < max(value) OVER pool
            THEN abs(value - avg(value) OVER pool) / stddev_pop(value) OVER pool END AS score,
       coalesce(score > CASE WHEN metric = 'scrape_duration_seconds' THEN 2 ELSE 0.1 END, false) AS is_anomaly
FROM ${points_with_nulls} WINDOW pool AS (PARTITION BY metric)
