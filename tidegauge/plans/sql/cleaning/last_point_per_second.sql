SELECT point_id, metric, series_id, ts, value, pos + 1 AS pos FROM ${series_per_second}
