SELECT datasource_uid, metric, labels, ts, value, response_id
FROM ${flatten_frames} JOIN (SELECT response_id, fetched_at FROM frame_responses) USING (response_id)
WHERE ref_id = 'A'
QUALIFY 1 = row_number() OVER (PARTITION BY datasource_uid, metric, labels, ts
                               ORDER BY fetched_at DESC, response_id DESC, frame_pos DESC, point_pos DESC)
