SELECT point_id, metric, series_id, ts, earlier[-size:] AS inputs, value AS target,
       CASE WHEN pos - size < 4 * (n - size) // 5 THEN 'train' ELSE 'test' END AS split
FROM (
    SELECT *, CASE WHEN metric = 'duration_milliseconds_bucket' THEN 20 ELSE 10 END AS size,
           list(value) OVER (PARTITION BY metric,
               series_id ORDER BY pos ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS earlier
    FROM ${valid_series}
)
WHERE pos >= size
