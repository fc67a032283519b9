WITH named AS (
    SELECT *, coalesce(json_type(panel, '$.datasource'), 'NULL') AS kind,
           CASE WHEN kind = 'VARCHAR' THEN nullif(panel ->> 'datasource', '') END AS datasource_name
    FROM ${dashboard_panels}
), known AS (
    SELECT * FROM datasources QUALIFY datasource_id = max(datasource_id) OVER (PARTITION BY datasource_name)
)
SELECT dashboard_id, panel_pos, (panel ->> 'id')::BIGINT AS panel_id,
       CASE WHEN kind NOT IN ('NULL', 'VARCHAR') THEN 'not_a_name' WHEN datasource_name IS NULL THEN 'missing'
            WHEN datasource_id IS NULL THEN 'unknown' ELSE 'resolved' END AS state,
       datasource_name, datasource_id, datasource_uid
FROM named LEFT JOIN known USING (datasource_name)
