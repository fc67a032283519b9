WITH samples AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at, response_id, frame_pos, point_pos) AS point_id
    FROM ${flatten_frames} JOIN (SELECT response_id, fetched_at FROM frame_responses) USING (response_id)
    WHERE ref_id = 'A'
)
SELECT * FROM ${stacked_points}
