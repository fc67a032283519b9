WITH queries AS (
    SELECT response_id, datasource_uid, metric, ref_id,
           json_extract(json_extract(doc -> 'results', '/' || ref_id), '$.frames[*]') AS frames
    FROM (SELECT *, ${json_document} AS doc, unnest(['A', 'A-Instant']) AS ref_id FROM frame_responses)
), frames AS (
    SELECT * EXCLUDE (frame), (frame -> '$.schema.fields[1].labels')::MAP(VARCHAR, VARCHAR) AS label_map,
           (frame -> '$.data.values[0]')::BIGINT[] AS times, (frame -> '$.data.values[1]')::DOUBLE[] AS numbers
    FROM (SELECT * EXCLUDE (frames), generate_subscripts(frames, 1)::INT AS frame_pos, unnest(frames) AS frame
          FROM queries)
)
SELECT response_id, ref_id, frame_pos, point_pos, datasource_uid, metric, labels,
       epoch_ms(times[point_pos]) AS ts, numbers[point_pos] AS value
FROM (SELECT *, ${label_text} AS labels, generate_subscripts(times, 1)::INT AS point_pos FROM frames)
WHERE point_pos <= len(numbers)
