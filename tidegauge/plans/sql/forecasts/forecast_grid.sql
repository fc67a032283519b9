SELECT DISTINCT metric, ts, false AS is_future FROM ${finite_points}
UNION ALL
SELECT metric, max(ts) + to_seconds(15 * unnest(range(1, 101))), true FROM ${finite_points} GROUP BY metric
