SELECT series_ref, metric, datasource_uid, sample_ts AS ts, value
FROM ${minute_values} minutes LEFT JOIN series_labels USING (series_ref) WHERE minutes.ts = TIMESTAMP '2025-03-17'
