WITH modes AS (
    SELECT metric, column_pos, first(text ORDER BY uses DESC, text) AS usual
    FROM (SELECT metric, column_pos, text, count(*) AS uses FROM ${label_cells} WHERE text IS NOT NULL GROUP BY ALL)
          GROUP BY ALL
), imputed AS (
    SELECT * REPLACE (coalesce(text, usual) AS text) FROM ${label_cells} JOIN modes USING (metric, column_pos)
    WHERE column_name <> 'http_status_code'
), indicators AS (
    SELECT metric, column_pos, text, count(*) / sum(count(*)) OVER (PARTITION BY metric, column_pos) AS share,
           (1 - share) / share AS square_if_set,
           CASE WHEN share < 1 THEN share / (1 - share) ELSE 0 END AS square_if_unset
    FROM imputed GROUP BY metric, column_pos, text
), encoded AS (
    SELECT point_id, list(column_name || '=' || text ORDER BY column_pos) AS categories, sum(squares) AS label_squares
    FROM imputed JOIN (
        SELECT *, square_if_set - square_if_unset + sum(square_if_unset)
                   OVER (PARTITION BY metric, column_pos) AS squares FROM indicators
    ) USING (metric, column_pos, text)
    GROUP BY point_id
), standardised AS (
    SELECT point_id, metric,
           coalesce((COLUMNS('_z') - avg(COLUMNS('_z')) OVER pool) / nullif(stddev_pop(COLUMNS('_z')) OVER pool, 0), 0)
    FROM (
        SELECT point_id, metric, coalesce(value, favg(value) OVER (PARTITION BY metric)) AS value_z,
               coalesce(status, favg(status) OVER (PARTITION BY metric)) AS status_z,
               day(ts) AS day_z, month(ts) AS month_z, year(ts) AS year_z
        FROM ${points_with_nulls}
    )
    WINDOW pool AS (PARTITION BY metric)
)
SELECT standardised.*, coalesce(categories, []) AS categories,
       coalesce(label_squares,
           0) + value_z ** 2 + status_z ** 2 + day_z ** 2 + month_z ** 2 + year_z ** 2 AS squared_length
FROM standardised LEFT JOIN encoded USING (point_id)
