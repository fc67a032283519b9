SELECT dashboard_id, datasource_uid, coalesce(panel ->> 'type', 'Unknown') AS panel_type, first_type AS datasource_type,
       list(prefix ORDER BY panel_pos, target_pos) AS prefixes,
       list((panel ->> 'id')::BIGINT ORDER BY panel_pos, target_pos) AS panel_ids,
       list(coalesce(panel ->> 'title', 'Unnamed Panel') ORDER BY panel_pos, target_pos) AS panel_titles
FROM (
    SELECT *, first_value(datasource_type)
               OVER (PARTITION BY dashboard_id, datasource_uid ORDER BY panel_pos, target_pos) AS first_type
    FROM ${dashboard_targets} WHERE expr <> '' AND datasource_uid IS NOT NULL
)
GROUP BY ALL
