WITH trends AS (
    SELECT *, pos % 240 AS phase,
           (sum(value) OVER (series ROWS BETWEEN 119 PRECEDING AND 119 FOLLOWING)
                + (lag(value, 120) OVER series + lead(value, 120) OVER series) / 2) / 240 AS trend
    FROM ${valid_series} WHERE n >= 480 WINDOW series AS (PARTITION BY metric, series_id ORDER BY pos)
), seasons AS (
    SELECT metric, series_id, phase,
           avg(value - trend) - avg(avg(value - trend)) OVER (PARTITION BY metric, series_id) AS seasonal
    FROM trends GROUP BY metric, series_id, phase
)
SELECT point_id, metric, series_id, ts, value, trend, value - trend AS detrended, seasonal,
       detrended - seasonal AS residual
FROM trends JOIN seasons USING (metric, series_id, phase)
