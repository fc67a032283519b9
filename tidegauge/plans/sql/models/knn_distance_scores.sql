SELECT point_id, metric, series_id, ts, value, max(abs(shift)) FILTER (nearness = 4) AS score,
       max(abs(shift)) FILTER (nearness = 5) AS score_without_self
FROM ${finite_points} LEFT JOIN ${value_neighbours} USING (point_id) GROUP BY ALL
