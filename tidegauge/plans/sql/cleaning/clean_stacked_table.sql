WITH cells AS (
    SELECT *, row_number() OVER (PARTITION BY metric, is_status ORDER BY point_id) AS pos
    FROM (SELECT point_id, metric, unnest([false, true]) AS is_status, unnest([value, status]) AS number
          FROM ${points_with_nulls})
), known AS (SELECT * FROM cells WHERE number IS NOT NULL
), filled AS (
    SELECT p.point_id,
           list(CASE WHEN b.pos > a.pos THEN a.number + (b.number - a.number) * (p.pos - a.pos) / (b.pos - a.pos)
                     ELSE coalesce(a.number, b.number) END ORDER BY p.is_status) AS numbers
    FROM cells p
    ASOF LEFT JOIN known a ON a.metric = p.metric AND a.is_status = p.is_status AND a.pos <= p.pos
    ASOF LEFT JOIN known b ON b.metric = p.metric AND b.is_status = p.is_status AND b.pos >= p.pos
    GROUP BY ALL
), labelled AS (
    SELECT point_id, metric, series_id, ts, value,
           coalesce(first_value(COLUMNS('instance|job|http_|_name|_kind|_code|^le$') IGNORE NULLS) OVER later,
                    last_value(COLUMNS('instance|job|http_|_name|_kind|_code|^le$') IGNORE NULLS) OVER earlier)
    FROM metric_points
    WINDOW earlier AS (PARTITION BY metric ORDER BY point_id),
           later AS (PARTITION BY metric ORDER BY point_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT labelled.* REPLACE (numbers[1] AS value, numbers[2] AS http_status_code)
FROM labelled JOIN filled USING (point_id)
