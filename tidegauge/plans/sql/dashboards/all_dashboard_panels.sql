WITH laid_out AS (
    SELECT dashboard_id, title,
           CASE WHEN json_type(doc, '$.dashboard.panels') = 'ARRAY' THEN 'panels' ELSE 'rows' END AS layout,
           CASE WHEN layout = 'panels' THEN json_extract(doc, '$.dashboard.panels[*]')
                ELSE json_extract(doc, '$.dashboard.rows[*].panels[*]') END AS panels
    FROM (SELECT DISTINCT dashboard_id, title FROM dashboard_index)
    JOIN (SELECT dashboard_id, ${json_document} AS doc FROM dashboard_docs) USING (dashboard_id)
)
SELECT dashboard_id, panel_pos, title AS dashboard_title, layout, (panel ->> 'id')::BIGINT AS panel_id,
       coalesce(panel ->> 'title', 'Unnamed Panel') AS panel_title
FROM (SELECT *, generate_subscripts(panels, 1)::INT AS panel_pos, unnest(panels) AS panel FROM laid_out)
