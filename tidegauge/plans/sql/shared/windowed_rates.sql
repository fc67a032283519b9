-- Needs a table "windows" (series_ref, step, width in milliseconds).
WITH members AS (
    SELECT windows.*, epoch_ms(ts) AS time, value,
           lag(value) OVER (PARTITION BY windows.series_ref, step ORDER BY ts) AS previous
    FROM windows JOIN ${counting_samples} samples
      ON samples.series_ref = windows.series_ref AND ts <= step AND epoch_ms(ts) > epoch_ms(step) - width
), totals AS (
    SELECT series_ref, step, width, count(*) AS samples, arg_min(value, time) AS first_value,
           arg_max(value, time) - arg_min(value,
               time) + sum(CASE WHEN value < previous THEN previous ELSE 0 END) AS increase,
           max(time) - min(time) AS span, min(time) - epoch_ms(step) + width AS to_start,
           epoch_ms(step) - max(time) AS to_end
    FROM members GROUP BY series_ref, step, width HAVING count(*) >= 2
), extended AS (
    SELECT *, CASE WHEN to_start * (samples - 1) >= 1.1 * span THEN span / (samples - 1) / 2
               ELSE to_start END AS earlier,
              CASE WHEN to_end * (samples - 1) >= 1.1 * span THEN span / (samples - 1) / 2 ELSE to_end END AS later
    FROM totals
)
SELECT series_ref, step AS ts, samples::INT AS samples, increase,
       increase * (span + later + CASE WHEN increase > 0 AND first_value >= 0
                                       THEN least(earlier, span * first_value / increase) ELSE earlier END)
           / span / (width / 1000) AS rate
FROM extended
