SELECT dashboard_id, panel_pos, coalesce(target_pos, 0) AS target_pos, (panels.panel ->> 'id')::BIGINT AS panel_id,
       coalesce(panels.panel ->> 'title', 'Unnamed Panel') AS panel_title,
       coalesce(panels.panel ->> 'type', 'Unknown') AS panel_type,
       CASE WHEN target_pos > 0 THEN coalesce(datasource_uid, 'Unknown datasource') END AS datasource_uid,
       CASE WHEN target_pos > 0 THEN coalesce(expr, 'No query found') END AS expr,
       coalesce(expr, '') <> '' AND datasource_uid IS NOT NULL AS runnable
FROM ${dashboard_panels} panels LEFT JOIN ${dashboard_targets} USING (dashboard_id, panel_pos)
