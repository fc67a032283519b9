SELECT point_id, metric, series_id, ts, value AS actual,
       lag(value) OVER (PARTITION BY metric, series_id ORDER BY pos) AS predicted, abs(actual - predicted) AS abs_error,
       CASE WHEN pos <= 4 * (n - 1) // 5 THEN 'train' ELSE 'test' END AS split
FROM ${valid_series} QUALIFY predicted IS NOT NULL
