SELECT dashboard_id, fetched_at, generate_subscripts(panels, 1)::INT AS panel_pos, unnest(panels) AS panel
FROM (SELECT *, json_extract(${json_document}, '$.dashboard.panels[*]') AS panels FROM dashboard_docs)
