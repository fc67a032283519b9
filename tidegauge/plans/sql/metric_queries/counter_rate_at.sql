WITH windows AS (SELECT DISTINCT series_ref, TIMESTAMP '2025-03-17' AS step, 60000 AS width FROM raw_samples)
SELECT * EXCLUDE (ts) FROM ${windowed_rates}
