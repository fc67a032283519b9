WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY datasource_uid, metric, labels ORDER BY ts, value DESC NULLS LAST) AS pos,
           if(value IS NULL, NULL, pos) AS known_at
    FROM ${extract_metrics}
), bracketed AS (
    SELECT *, last_value(value IGNORE NULLS) OVER rising AS low, max(known_at) OVER rising AS low_at,
           last_value(value IGNORE NULLS) OVER falling AS high, min(known_at) OVER falling AS high_at
    FROM numbered
    WINDOW rising AS (PARTITION BY datasource_uid, metric, labels ORDER BY pos),
           falling AS (PARTITION BY datasource_uid, metric, labels ORDER BY pos DESC)
), firsts AS (
    SELECT datasource_uid, metric, labels, ts,
           arg_min(coalesce(value, low + (high - low) * (pos - low_at) / (high_at - low_at), low, high), pos) AS value,
           count(*) AS points
    FROM bracketed GROUP BY ALL
)
SELECT *, avg(value) OVER series - if(metric = 'calls_total', 3, 2) * stddev_samp(value) OVER series AS lower_bound,
       avg(value) OVER series + if(metric = 'calls_total', 3, 2) * stddev_samp(value) OVER series AS upper_bound,
       coalesce(greatest(lower_bound - value, value - upper_bound) > 1e-9, false) AS is_anomaly
FROM firsts WINDOW series AS (PARTITION BY datasource_uid, metric, labels)
