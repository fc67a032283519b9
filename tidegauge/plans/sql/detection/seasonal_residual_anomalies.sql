WITH trends AS (
    SELECT *, CASE WHEN n >= 10 AND pos BETWEEN 2 AND n - 3
                   THEN avg(value) OVER (PARTITION BY metric,
                       series_id ORDER BY pos ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) END AS trend,
           pos % 5 AS phase
    FROM ${valid_series}
), seasons AS (
    SELECT metric, series_id, phase,
           avg(value - trend) - avg(avg(value - trend)) OVER (PARTITION BY metric, series_id) AS seasonal
    FROM trends GROUP BY metric, series_id, phase
)
SELECT *, CASE WHEN stddev_pop(residual) OVER series >= 1e-9
               THEN abs(residual - avg(residual) OVER series) / stddev_pop(residual) OVER series END AS score,
       coalesce(score > 2.5, false) AS is_anomaly
FROM (
    SELECT point_id, metric, series_id, ts, value, trend, seasonal, value - trend - seasonal AS residual
    FROM trends JOIN seasons USING (metric, series_id, phase)
)
WINDOW series AS (PARTITION BY metric, series_id)
