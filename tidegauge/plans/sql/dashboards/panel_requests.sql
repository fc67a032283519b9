SELECT dashboard_id, panel_pos, request_mode, (panel ->> 'id')::BIGINT AS panel_id, expr,
       floor(epoch(fetched_at))::BIGINT - 86400 AS from_s, from_s + 86400 AS to_s, 60 AS step_s
FROM (
    SELECT *, unnest(['fixed', 'first_target']) AS request_mode,
           unnest(['sum(duration_milliseconds_count) by(service_name)', panel ->> '$.targets[0].expr']) AS expr
    FROM ${dashboard_panels}
)
WHERE expr <> ''
