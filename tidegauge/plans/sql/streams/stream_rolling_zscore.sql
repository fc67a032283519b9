WITH accepted AS (
    SELECT * FROM ${finite_points}
    QUALIFY coalesce(ts > max(ts) OVER (PARTITION BY metric, series_id ORDER BY point_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT *, avg(value) OVER prior AS window_mean, stddev_samp(value) OVER prior AS window_sd,
       abs(value - window_mean) / window_sd AS score
FROM accepted WINDOW prior AS (PARTITION BY metric,
    series_id ORDER BY point_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER prior = 10 AND min(value) OVER prior < max(value) OVER prior AND score - 3 > 1e-9
