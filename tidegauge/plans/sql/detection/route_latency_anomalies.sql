WITH buckets AS (
    SELECT service_name, http_route, time_bucket(INTERVAL 5 MINUTE, ts) AS ts,
           avg(value) FILTER (metric = 'duration_milliseconds_sum') AS duration,
           avg(value) FILTER (metric = 'duration_milliseconds_count') AS calls
    FROM metric_points
    WHERE isfinite(value) AND span_kind = 'SPAN_KIND_SERVER' AND service_name IS NOT NULL AND http_route IS NOT NULL
    GROUP BY ALL
), quartiles AS (
    SELECT *, duration / calls AS mean_ms,
           quantile_cont(duration / calls, [0.25, 0.75]) OVER (PARTITION BY service_name, http_route) AS q
    FROM buckets WHERE duration IS NOT NULL AND calls > 0
)
SELECT service_name, http_route, ts, mean_ms, q[1] - 1.5 * (q[2] - q[1]) AS lower_bound,
       q[2] + 1.5 * (q[2] - q[1]) AS upper_bound,
       greatest(lower_bound - mean_ms, mean_ms - upper_bound) > 1e-9 AS is_anomaly
FROM quartiles
