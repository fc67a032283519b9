WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY metric, series_id ORDER BY ts, point_id) AS pos FROM ${points_with_nulls}
), known AS (SELECT metric, series_id, pos, value FROM placed WHERE value IS NOT NULL)
SELECT point_id, p.metric, p.series_id, ts,
       CASE WHEN b.pos > a.pos THEN a.value + (b.value - a.value) * ((p.pos - a.pos) / (b.pos - a.pos))
            ELSE a.value END AS interpolated,
       b.value AS backward, a.value AS forward
FROM placed p
ASOF LEFT JOIN known a ON a.metric = p.metric AND a.series_id = p.series_id AND a.pos <= p.pos
ASOF LEFT JOIN known b ON b.metric = p.metric AND b.series_id = p.series_id AND b.pos >= p.pos
