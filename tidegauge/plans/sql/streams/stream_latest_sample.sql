SELECT series_ref, metric, sample_id, ts, value FROM ${counting_samples} LEFT JOIN series_labels USING (series_ref)
QUALIFY ts = max(ts) OVER (PARTITION BY series_ref)
