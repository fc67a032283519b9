SELECT run_id, metric, datasource_uid, datasource_type, expr, start AS from_ms,
       least(to_ms, start + 1539 * 15000 - 1) AS to_ms
FROM (SELECT *, unnest(generate_series(from_ms, to_ms, 1539 * 15000)) AS start FROM ${backfill_requests})
WHERE NOT is_instant
