WITH cells AS (SELECT * FROM ${label_cells} WHERE column_name NOT IN ('http_status_code', 'le')),
vocabulary AS (
    SELECT *, (1 + row_number() OVER (PARTITION BY metric ORDER BY column_pos, text NULLS LAST))::INT AS slot
    FROM (SELECT DISTINCT metric, column_pos, text FROM cells WHERE ts < TIMESTAMP '2025-03-13')
), slots AS (
    SELECT point_id, list(slot ORDER BY slot) AS hot_slots
    FROM cells JOIN vocabulary v ON v.metric = cells.metric AND v.column_pos = cells.column_pos
        AND v.text IS NOT DISTINCT FROM cells.text
    GROUP BY point_id
), fitted AS (
    SELECT metric, avg(value) AS value_mean, stddev_pop(value) AS value_sd, avg(status) AS status_mean,
           stddev_pop(status) AS status_sd
    FROM ${points_with_nulls} WHERE ts < TIMESTAMP '2025-03-13' GROUP BY metric
)
SELECT point_id, metric, coalesce((value - value_mean) / nullif(value_sd, 0), 0) AS value_z,
       coalesce((status - status_mean) / nullif(status_sd, 0), 0) AS status_z, coalesce(hot_slots, []) AS hot_slots,
       width
FROM ${points_with_nulls} JOIN fitted USING (metric) LEFT JOIN slots USING (point_id)
JOIN (SELECT metric, max(slot) + 1 AS width FROM vocabulary GROUP BY metric) USING (metric)
