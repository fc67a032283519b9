SELECT series_ref, ts, value, coalesce(label_map['service_name'], '') AS service_name,
       label_map['http_route'] AS http_route, label_map['http_status_code'] AS http_status_code
FROM ${counting_samples} JOIN ${labelled_series} USING (series_ref)
WHERE metric = 'duration_milliseconds_count' AND label_map['span_kind'] = 'SPAN_KIND_SERVER' AND http_status_code <> ''
  AND regexp_full_match(http_route, '/api/.*') AND ts BETWEEN TIMESTAMP '2025-03-16' AND TIMESTAMP '2025-03-17'
