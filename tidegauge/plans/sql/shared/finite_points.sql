SELECT point_id, metric, series_id, ts, value FROM metric_points WHERE isfinite(value)
