WITH checked AS (
    SELECT metric, series_id, ts, score::DOUBLE AS score, 'bitmap' AS scorer,
           10 * score > max(score) OVER series AS is_abnormal
    FROM ${bitmap_scores} WINDOW series AS (PARTITION BY metric, series_id) QUALIFY count(*) OVER series >= 2000
    UNION ALL
    SELECT metric, series_id, ts, score, 'ema', score > 3
    FROM ${ema_derivative_scores} QUALIFY count(*) OVER (PARTITION BY metric, series_id) < 2000
)
SELECT metric, series_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS points, max(score) AS score, scorer
FROM (SELECT *, sum((NOT is_abnormal)::INT) OVER (PARTITION BY metric, series_id ORDER BY ts) AS run FROM checked)
WHERE is_abnormal GROUP BY metric, series_id, scorer, run
