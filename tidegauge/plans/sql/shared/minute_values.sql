SELECT series_ref, step AS ts, max(samples.ts) AS sample_ts, arg_max(value, samples.ts) AS value
FROM (SELECT *, date_trunc('minute', ts) + to_minutes(unnest(range(6))) AS step FROM ${counting_samples}) samples
WHERE samples.ts <= step AND samples.ts > step - INTERVAL 5 MINUTE
GROUP BY series_ref, step
