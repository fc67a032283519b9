SELECT point_id, metric, series_id, ts, unnest(range(12)) AS column_pos,
       unnest(['exported_instance', 'exported_job', 'http_method', 'http_route', 'http_status_code', 'instance', 'job',
               'service_name', 'span_kind', 'span_name', 'status_code', 'le']) AS column_name,
       unnest([exported_instance, exported_job, http_method, http_route, http_status_code, instance, job,
               service_name, span_kind, span_name, status_code, le]) AS text
FROM metric_points
