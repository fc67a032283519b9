SELECT datasource_uid, metric, count(DISTINCT series_ref) AS series_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM raw_samples JOIN series_labels USING (series_ref)
WHERE ts BETWEEN TIMESTAMP '2025-03-16 23:00:00' AND TIMESTAMP '2025-03-17' GROUP BY ALL
