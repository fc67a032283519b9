WITH sides AS (
    SELECT *, ${label_text} AS labels FROM ${minute_values} JOIN ${labelled_series} USING (series_ref)
    WHERE label_map['span_kind'] = 'SPAN_KIND_SERVER' AND label_map['service_name'] <> ''
        AND label_map['http_status_code'] <> ''
), single AS (
    SELECT * FROM sides QUALIFY count(*) OVER (PARTITION BY datasource_uid, metric, labels, ts) = 1
), means AS (
    SELECT sums.series_ref, ts, sums.label_map['service_name'] AS service_name,
           coalesce(sums.label_map['http_route'], '') AS http_route, sums.value / nullif(counts.value, 0) AS mean_ms
    FROM single sums JOIN single counts USING (datasource_uid, labels, ts)
    WHERE sums.metric = 'duration_milliseconds_sum' AND counts.metric = 'duration_milliseconds_count'
)
SELECT *, row_number()
           OVER (PARTITION BY service_name, ts ORDER BY mean_ms DESC NULLS LAST, series_ref)::INT AS latency_rank
FROM means
