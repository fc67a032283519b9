WITH sides AS (
    SELECT *, list_sort(list(value) OVER (in_order ROWS BETWEEN 31 PRECEDING AND 1 PRECEDING)) AS earlier,
           list_sort(list(value) OVER (in_order ROWS BETWEEN CURRENT ROW AND 30 FOLLOWING)) AS later,
           value - lag(value) OVER in_order AS jump
    FROM ${valid_series}
    WINDOW in_order AS (PARTITION BY metric, series_id ORDER BY pos)
), measured AS (
    SELECT *, later[16] - earlier[16] AS change,
           greatest(earlier[24] - earlier[8], later[24] - later[8]) / 1.349 AS deviation
    FROM sides
    WHERE pos >= 31 AND pos + 31 <= n
), candidates AS (
    SELECT *, sign(change) * jump AS step,
           sign(change) * list_sum([list_sum([sign(b - a) FOR a IN earlier]) FOR b IN later]) / 961 AS separation
    FROM measured
    WHERE abs(change) - 5 * deviation > 1e-9
)
SELECT point_id, metric, series_id, ts, earlier[16] AS level_before, later[16] AS level_after,
       abs(change) / nullif(deviation, 0) AS score, separation
FROM candidates own
WHERE NOT EXISTS (
    SELECT 1
    FROM candidates rival
    WHERE rival.metric = own.metric AND rival.series_id = own.series_id AND abs(rival.pos - own.pos) < 31
      AND [rival.separation, rival.step, -rival.pos] > [own.separation, own.step, -own.pos]
)
