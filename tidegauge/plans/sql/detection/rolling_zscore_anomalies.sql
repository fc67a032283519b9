WITH windows AS (
    SELECT *, if(metric = 'scrape_duration_seconds', 5, 10) AS size, recent[-size:] AS own,
           recent[-size - 1:-2] AS prior
    FROM (SELECT *, list(value) OVER (PARTITION BY metric, series_id ORDER BY pos ROWS 10 PRECEDING) AS recent
          FROM ${valid_series})
)
SELECT point_id, metric, series_id, ts, value,
       CASE WHEN pos + 1 >= size AND list_min(own) < list_max(own) THEN abs(value - list_avg(own))
            / list_stddev_samp(own) END AS score,
       CASE WHEN pos >= size AND list_min(prior) < list_max(prior)
            THEN abs(value - list_avg(prior)) / list_stddev_samp(prior) END AS prior_score,
       coalesce(prior_score - 3 > 1e-9, false) AS is_anomaly
FROM windows
