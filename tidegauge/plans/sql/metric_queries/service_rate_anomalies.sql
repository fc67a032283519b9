WITH totals AS (
    SELECT coalesce(label_map['service_name'], '') AS service_name, ts, sum(rate) AS total_rate,
           count(*) AS series_count
    FROM ${stream_counter_rate} JOIN ${labelled_series} USING (series_ref) WHERE metric = 'calls_total' GROUP BY ALL
)
SELECT *, CASE WHEN stddev_pop(total_rate) OVER service >= 1e-9
               THEN abs(total_rate - avg(total_rate) OVER service) / stddev_pop(total_rate) OVER service END AS score,
       coalesce(score - 3 > 1e-9, false) AS is_anomaly
FROM totals WINDOW service AS (PARTITION BY service_name)
