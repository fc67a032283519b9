SELECT point_id, metric, series_id, ts, value, lower_bound, upper_bound,
       metric_points.* EXCLUDE (point_id, datasource_uid, metric, series_id, ts, value)
FROM metric_points JOIN ${metric_fences} USING (metric)
WHERE isfinite(value) AND value NOT BETWEEN lower_bound AND upper_bound
