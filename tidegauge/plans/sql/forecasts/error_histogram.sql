WITH ranges AS (SELECT metric, split, min(abs_error) AS low, max(abs_error) AS high FROM ${one_step_errors}
                GROUP BY ALL),
counts AS (
    SELECT metric, split, if(high = low, 0, least(49, floor(50 * (abs_error - low) / (high - low))))::INT AS bin,
           count(*) AS points
    FROM ${one_step_errors} JOIN ranges USING (metric, split) GROUP BY ALL
)
SELECT metric, split, bin, low + bin * (high - low) / 50 AS bin_low, low + (bin + 1) * (high - low) / 50 AS bin_high,
       coalesce(points, 0) AS points
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges) LEFT JOIN counts USING (metric, split, bin)
