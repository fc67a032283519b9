WITH windows AS (
    SELECT DISTINCT series_ref, step, 128000 AS width
    FROM (
        SELECT series_ref, TIMESTAMP '2025-03-15'
            + to_seconds(113 * (date_diff('second', TIMESTAMP '2025-03-15', ts) // 113 + unnest(range(3)))) AS step
        FROM raw_samples
    )
    WHERE step BETWEEN TIMESTAMP '2025-03-15' AND TIMESTAMP '2025-03-17'
)
SELECT datasource_uid, metric, series_ref, ts, rate FROM ${windowed_rates} JOIN series_labels USING (series_ref)
