SELECT *, row_number() OVER (series ORDER BY ts) - 1 AS pos, count(*) OVER series AS n
FROM (SELECT * FROM ${finite_points} QUALIFY point_id = min(point_id) OVER (PARTITION BY metric, series_id, ts))
WINDOW series AS (PARTITION BY metric, series_id)
