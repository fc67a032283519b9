SELECT DISTINCT sample_id, metric, ts, CASE WHEN isfinite(value) THEN value END AS value,
       label_map['exported_instance'] AS exported_instance, label_map['exported_job'] AS exported_job,
       label_map['http_method'] AS http_method, label_map['http_route'] AS http_route,
       label_map['http_status_code'] AS http_status_code, label_map['instance'] AS instance, label_map['job'] AS job,
       label_map['service_name'] AS service_name, label_map['span_kind'] AS span_kind,
       label_map['span_name'] AS span_name,
       label_map['status_code'] AS status_code, label_map['le'] AS le, label_map['tenant'] AS tenant,
       label_map['kind'] AS kind
FROM raw_samples JOIN ${labelled_series} USING (series_ref)
