SELECT datasource_uid, metric, response_id, ts, value, labels
FROM ${flatten_frames} JOIN (SELECT response_id, fetched_at FROM frame_responses) USING (response_id)
WHERE ref_id = 'A'
QUALIFY rank() OVER (PARTITION BY datasource_uid, metric ORDER BY fetched_at DESC, response_id DESC) = 1
