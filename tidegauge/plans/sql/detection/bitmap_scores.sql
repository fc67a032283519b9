WITH symbols AS (
    SELECT *, least(200, n // 80) AS w,
           least(3, coalesce(floor(4 * (value - min(value) OVER series)
               / nullif(max(value) OVER series - min(value) OVER series, 0)), 0))::INT AS symbol
    FROM ${series_per_second} WINDOW series AS (PARTITION BY metric, series_id)
), pairs AS (
    SELECT *, 4 * lag(symbol) OVER (PARTITION BY metric, series_id ORDER BY pos) + symbol AS pair FROM symbols
), windows AS (
    SELECT *, list(pair) OVER (series ROWS BETWEEN greatest(w - 1, 1) PRECEDING AND 1 PRECEDING) AS earlier,
              list(pair) OVER (series ROWS BETWEEN 1 FOLLOWING AND greatest(w - 1, 1) FOLLOWING) AS later
    FROM pairs WINDOW series AS (PARTITION BY metric, series_id ORDER BY pos)
)
SELECT point_id, metric, series_id, ts, value, symbol,
       CASE WHEN w >= 2 AND pos >= w AND pos + w <= n
            THEN list_sum([(len([a FOR a IN earlier IF a = kind]) - len([b FOR b IN later IF b = kind])) ** 2
                FOR kind IN range(16)])
            ELSE 0 END::BIGINT AS score
FROM windows
