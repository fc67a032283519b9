WITH violations AS (
    SELECT *, abs(value - avg(value) OVER series) / stddev_samp(value) OVER series AS score
    FROM ${finite_points} WINDOW series AS (PARTITION BY metric, series_id)
    QUALIFY min(value) OVER series < max(value) OVER series AND score - 3 > 1e-9
), openings AS (
    SELECT *, coalesce(ts >= lag(ts) OVER (PARTITION BY metric, series_id ORDER BY ts) + INTERVAL 5 MINUTE,
           true) AS opens FROM violations
)
SELECT metric, series_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS points, max(score) AS score
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY metric, series_id ORDER BY ts) AS incident FROM openings)
GROUP BY metric, series_id, incident
