WITH near AS (SELECT * FROM ${value_neighbours} WHERE nearness <= 4 AND shift <> 0),
angles AS (SELECT point_id, 1 / (a.shift * b.shift) AS angle FROM near a JOIN near b USING (point_id)
           WHERE a.nearness < b.nearness)
SELECT point_id, metric, series_id, ts, value, count(angle)::INT AS pairs,
       if(min(angle) = max(angle), 0, -var_pop(angle)) AS score
FROM ${finite_points} LEFT JOIN angles USING (point_id) GROUP BY ALL
