SELECT dashboard_id, panel_pos, target_pos, panel, target ->> 'expr' AS expr,
       target ->> '$.datasource.uid' AS datasource_uid, target ->> '$.datasource.type' AS datasource_type,
       regexp_replace(split_part(target ->> 'expr', '{', 1), '^\s+|\s+$', '', 'g') AS prefix
FROM (
    SELECT *, generate_subscripts(targets, 1)::INT AS target_pos, unnest(targets) AS target
    FROM (SELECT *, json_extract(panel, '$.targets[*]') AS targets FROM ${dashboard_panels})
)
