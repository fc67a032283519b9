WITH runs AS (
    SELECT *, try_strptime(from_text, '%Y-%m-%d %H:%M:%S') AS from_time,
           try_strptime(to_text, '%Y-%m-%d %H:%M:%S') AS to_time,
           coalesce(utc_offset_min, 0) * 60000 AS offset_ms, unnest(['A', 'A-Instant']) AS ref_id
    FROM ${listed_metrics} WHERE length(from_text) = 19 AND length(to_text) = 19
), kinds AS (
    SELECT datasource_uid, arg_max(datasource_type, datasource_id) AS datasource_type FROM datasources GROUP BY ALL
)
SELECT run_id, metric, ref_id, ref_id <> 'A' AS is_instant, datasource_uid, datasource_type,
       'rate(' || metric || '[$__rate_interval])' AS expr, epoch_ms(from_time) - offset_ms AS from_ms,
       epoch_ms(to_time) - offset_ms AS to_ms, 15000 AS interval_ms, 1539 AS max_points
FROM runs LEFT JOIN kinds USING (datasource_uid)
WHERE from_time IS NOT NULL AND to_time IS NOT NULL
