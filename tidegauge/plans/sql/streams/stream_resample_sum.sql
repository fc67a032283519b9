SELECT metric, coalesce(service_name, '') AS service_name, time_bucket(INTERVAL 5 MINUTE, ts) AS ts,
       sum(value) AS total, count(*) AS points
FROM metric_points WHERE isfinite(value) GROUP BY ALL
