WITH bucketed AS (SELECT metric, time_bucket(INTERVAL 5 MINUTE, ts) AS ts, value FROM ${points_with_nulls}),
grid AS (SELECT metric, unnest(generate_series(min(ts), max(ts), INTERVAL 5 MINUTE)) AS ts FROM bucketed
         GROUP BY metric)
SELECT metric, ts, coalesce(sum(value), 0) AS total, count(value) AS points
FROM grid LEFT JOIN bucketed USING (metric, ts) GROUP BY ALL
