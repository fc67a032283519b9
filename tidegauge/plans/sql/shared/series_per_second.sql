SELECT *, row_number() OVER (series ORDER BY ts) - 1 AS pos, count(*) OVER series AS n
FROM (
    SELECT max(point_id) AS point_id, metric, series_id, date_trunc('second', ts) AS ts,
           arg_max(value, point_id) AS value
    FROM ${finite_points} GROUP BY ALL
)
WINDOW series AS (PARTITION BY metric, series_id)
