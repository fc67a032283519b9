SELECT response_id, result_pos, point_pos, metric, ${label_text} AS labels, ts, value
FROM ${result_points} WHERE query_kind = 'range'
