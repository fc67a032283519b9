WITH cells AS (
    SELECT point_id, metric, series_id, ts, column_name, text IS NOT NULL AS known FROM ${label_cells}
    UNION ALL SELECT point_id, metric, series_id, ts, 'value', value IS NOT NULL FROM ${points_with_nulls}
), reach AS (
    SELECT *, bool_or(known) OVER (series ORDER BY ts, point_id) AS known_before,
              bool_or(known) OVER (series ORDER BY ts DESC, point_id DESC) AS known_after,
              known OR (column_name = 'value' AND known_before) AS interpolated
    FROM cells WINDOW series AS (PARTITION BY metric, series_id, column_name)
)
SELECT metric, column_name, count(*) AS points, count(*) FILTER (NOT known) AS missing_raw,
       count(*) FILTER (NOT interpolated) AS after_interpolation,
       count(*) FILTER (NOT (interpolated OR known_after)) AS after_backward,
       count(*) FILTER (NOT (known_before OR known_after)) AS after_forward
FROM reach GROUP BY ALL
