WITH terms AS (
    SELECT metric, series_id, period_s::DOUBLE AS period_s, value,
           (epoch_us(ts) - min(epoch_us(ts)) OVER (PARTITION BY metric, series_id)) / (period_s * 1e6) AS cycles,
           epoch_us(ts) % (period_s::BIGINT * 1000000) / (period_s * 1e6) * 2 * pi() AS angle
    FROM ${valid_series}, unnest([3600, 86400, 604800]) AS periods(period_s)
), detrended AS (
    SELECT *, cycles - avg(cycles) OVER fit AS elapsed,
           value - avg(value) OVER fit - regr_slope(value, cycles) OVER fit * elapsed AS y,
           cos(angle) - avg(cos(angle)) OVER fit - regr_slope(cos(angle), cycles) OVER fit * elapsed AS c,
           sin(angle) - avg(sin(angle)) OVER fit - regr_slope(sin(angle), cycles) OVER fit * elapsed AS s
    FROM terms
    WINDOW fit AS (PARTITION BY metric, series_id, period_s)
), waves AS (
    SELECT metric, series_id, period_s, count(*) AS points, (count(*) - 1) / max(cycles) AS cycle_points,
           avg(c * c) * avg(s * s) - avg(c * s) ** 2 AS determinant,
           (avg(y * c) * avg(s * s) - avg(y * s) * avg(c * s)) / determinant AS of_cos,
           (avg(y * s) * avg(c * c) - avg(y * c) * avg(c * s)) / determinant AS of_sin,
           (of_cos * avg(y * c) + of_sin * avg(y * s)) / avg(y * y) AS explained,
           min(value) < max(value) AND avg(y * y) > 1e-9 * var_pop(value) AS leaves_line
    FROM detrended
    GROUP BY metric, series_id, period_s
    HAVING count(*) >= 12 AND max(cycles) >= 2 AND determinant >= 0.05
)
SELECT metric, series_id, period_s, points, cycle_points,
       if(leaves_line, sqrt(of_cos ** 2 + of_sin ** 2), 0) AS amplitude,
       if(leaves_line, least(explained, 1), 0) AS strength,
       (1 - strength) ** ((points - 4) / 2) AS p_value,
       strength >= 0.1 AND p_value < 0.001 AS is_seasonal,
       CASE WHEN is_seasonal THEN (atan2(of_sin, of_cos) / (2 * pi()) + 1) % 1 * period_s END AS peak_s
FROM waves
