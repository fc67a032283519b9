WITH samples AS (
    SELECT event_type AS metric, date_trunc('hour', ts) AS ts, value FROM events
    WHERE event_type IS NOT NULL AND ts IS NOT NULL
), grid AS (
    SELECT metric, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM samples GROUP BY metric
)
SELECT *, abs(value - avg(value) OVER pool) / nullif(stddev_pop(value) OVER pool, 0) AS score
FROM (SELECT metric, ts, coalesce(sum(value) FILTER (isfinite(value)), 0) AS value
      FROM grid LEFT JOIN samples USING (metric, ts) GROUP BY ALL)
WINDOW pool AS (PARTITION BY metric) QUALIFY score > 3
