WITH near AS (SELECT point_id, neighbour, abs(shift) AS distance FROM ${value_neighbours} WHERE nearness <= 20),
radii AS (SELECT point_id AS neighbour, max(distance) AS radius FROM near GROUP BY point_id),
densities AS (
    SELECT point_id, 1 / (avg(greatest(distance, radius)) + 1e-10) AS density FROM near JOIN radii USING (neighbour)
    GROUP BY point_id
), scores AS (
    SELECT near.point_id, avg(other.density) / any_value(own.density) AS score
    FROM near JOIN densities own USING (point_id) JOIN densities other ON other.point_id = neighbour
    GROUP BY near.point_id
)
SELECT *, coalesce(score > (1 + 1e-9) * quantile_cont(score, 0.9) OVER (PARTITION BY metric), false) AS is_anomaly
FROM ${finite_points} LEFT JOIN scores USING (point_id)
