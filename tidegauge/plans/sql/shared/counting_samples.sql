SELECT series_ref, ts, arg_max(value, sample_id) AS value, max(sample_id) AS sample_id
FROM raw_samples WHERE isfinite(value) GROUP BY ALL
