WITH slopes AS (
    SELECT *, coalesce(abs(value - lag(value) OVER series) / epoch(ts - lag(ts) OVER series),
                       abs(lead(value) OVER series - value) / epoch(lead(ts) OVER series - ts), 0) AS slope
    FROM ${series_per_second} WINDOW series AS (PARTITION BY metric, series_id ORDER BY pos)
), gaps AS (
    -- A term that lies 200 points back weighs less than 1e-19.
    SELECT *, abs(value - list_reduce(list(value) OVER recent, lambda ema, x: ema + 0.2 * (x - ema))) AS level_gap,
              abs(slope - list_reduce(list(slope) OVER recent, lambda ema, x: ema + 0.2 * (x - ema))) AS slope_gap
    FROM slopes WINDOW recent AS (PARTITION BY metric, series_id ORDER BY pos ROWS 200 PRECEDING)
), scores AS (
    SELECT *, if(stddev_pop(value) OVER series < 1e-12, 0, level_gap / stddev_pop(value) OVER series) AS level_score,
              if(stddev_pop(slope_gap) OVER series < 1e-12, 0,
                  slope_gap / stddev_pop(slope_gap) OVER series) AS slope_score,
              greatest(level_score, 0.65 * level_score + 0.35 * slope_score,
                  if(level_score > 0.94, slope_score, 0)) AS blend
    FROM gaps WINDOW series AS (PARTITION BY metric, series_id)
)
SELECT point_id, metric, series_id, ts, value, level_score, slope_score,
       if(blend < 0.001 * max(blend) OVER (PARTITION BY metric, series_id), 0, blend) AS score
FROM scores
