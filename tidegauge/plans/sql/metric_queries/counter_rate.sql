WITH windows AS (
    SELECT DISTINCT series_ref, epoch_ms((epoch_ms(ts) // 15000 + ahead) * 15000) AS step, 60000 AS width
    FROM (SELECT *, unnest(range(5)) AS ahead FROM raw_samples)
)
SELECT * FROM ${windowed_rates}
