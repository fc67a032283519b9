SELECT response_id, query_kind, result_pos, point_pos, all_labels, all_labels['__name__'] AS metric,
       map_from_entries([e FOR e IN map_entries(all_labels) IF e.key <> '__name__']) AS label_map,
       epoch_ms(round((pair ->> 0)::DOUBLE * 1000)::BIGINT) AS ts,
       CASE WHEN isfinite(try_cast(pair ->> 1 AS DOUBLE)) THEN try_cast(pair ->> 1 AS DOUBLE) END AS value
FROM (
    SELECT * EXCLUDE (pairs), generate_subscripts(pairs, 1)::INT AS point_pos, unnest(pairs) AS pair
    FROM (
        SELECT * EXCLUDE (entry),
               CASE WHEN query_kind = 'range' THEN json_extract(entry, '$.values[*]')
                    ELSE [json_extract(entry, '$.value')] END AS pairs
        FROM ${result_entries}
    )
)
