WITH means AS (
    SELECT coalesce(service_name, '') AS service_name, time_bucket(INTERVAL 5 MINUTE, ts) AS ts, series_id,
           try_cast(replace(le, '+', '') AS DOUBLE) AS bound, avg(value) AS rate
    FROM metric_points
    WHERE metric = 'duration_milliseconds_bucket' AND span_kind = 'SPAN_KIND_SERVER' AND isfinite(value)
      AND regexp_full_match(le, '\+Inf|[0-9]+(\.[0-9]+)?')
    GROUP BY 1, 2, 3, 4
), buckets AS (
    SELECT service_name, ts, bound, max(greatest(sum(rate), 0)) OVER (PARTITION BY service_name, ts ORDER BY bound) AS rate
    FROM means GROUP BY service_name, ts, bound
), steps AS (
    SELECT *, lag(bound, 1, 0) OVER rising AS low, lag(rate, 1, 0) OVER rising AS low_rate,
           max(if(isinf(bound), rate, NULL)) OVER whole AS request_rate
    FROM buckets
    WINDOW whole AS (PARTITION BY service_name, ts), rising AS (PARTITION BY service_name, ts ORDER BY bound)
    QUALIFY request_rate > 0 AND count(*) OVER whole > 1
), reached AS (
    SELECT *, if(isinf(bound), low, low + (bound - low) * (share * request_rate - low_rate) / (rate - low_rate)) AS ms
    FROM steps, unnest([0.5, 0.95, 0.99]::DOUBLE[]) AS shares(share)
    WHERE rate >= share * request_rate * (1 - 1e-9)
)
SELECT service_name, ts, request_rate, arg_min(ms, bound) FILTER (share = 0.5) AS p50_ms,
       arg_min(ms, bound) FILTER (share = 0.95) AS p95_ms, arg_min(ms, bound) FILTER (share = 0.99) AS p99_ms
FROM reached GROUP BY ALL
