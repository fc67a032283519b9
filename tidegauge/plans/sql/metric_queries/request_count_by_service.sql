SELECT group_label, coalesce(label_map[group_label], '') AS group_value, ts, sum(value) AS total,
       count(*) AS series_count
FROM ${minute_values} JOIN (SELECT *, unnest(['service_name', 'span_name']) AS group_label
                            FROM ${labelled_series}) USING (series_ref)
WHERE metric = 'duration_milliseconds_count' AND label_map['span_kind'] = 'SPAN_KIND_SERVER' GROUP BY ALL
