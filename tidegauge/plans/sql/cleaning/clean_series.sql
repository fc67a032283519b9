SELECT point_id, metric, series_id, ts, filled AS value,
       coalesce(first_value(COLUMNS('instance|job|http_|_name|_kind|_code|^le$') IGNORE NULLS) OVER later,
                last_value(COLUMNS('instance|job|http_|_name|_kind|_code|^le$') IGNORE NULLS) OVER earlier)
FROM metric_points JOIN (SELECT point_id, coalesce(interpolated, backward) AS filled FROM ${fill_gaps}) USING (point_id)
WINDOW earlier AS (PARTITION BY metric, series_id ORDER BY ts, point_id),
       later AS (PARTITION BY metric, series_id ORDER BY ts, point_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
