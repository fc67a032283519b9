SELECT point_id, metric,
       CASE WHEN high > low THEN (value - mean) / sd ELSE value * 0 END AS standardised,
       CASE WHEN high > low THEN (value - low) / (high - low) ELSE value * 0 END AS unit_scaled, value AS restored
FROM ${points_with_nulls} LEFT JOIN (
    SELECT metric, avg(value) AS mean, stddev_pop(value) AS sd, min(value) AS low, max(value) AS high
    FROM ${finite_points} GROUP BY metric
) USING (metric)
