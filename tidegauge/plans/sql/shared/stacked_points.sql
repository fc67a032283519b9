-- Needs a table "samples" (point_id, datasource_uid, metric, labels, ts, value).
SELECT point_id, datasource_uid, metric, min(point_id) OVER (PARTITION BY datasource_uid, metric, labels) AS series_id,
       ts, value, labels ->> 'exported_instance' AS exported_instance, labels ->> 'exported_job' AS exported_job,
       labels ->> 'http_method' AS http_method, labels ->> 'http_route' AS http_route,
       labels ->> 'http_status_code' AS http_status_code, labels ->> 'instance' AS instance, labels ->> 'job' AS job,
       labels ->> 'service_name' AS service_name, labels ->> 'span_kind' AS span_kind,
       labels ->> 'span_name' AS span_name, labels ->> 'status_code' AS status_code, labels ->> 'le' AS le,
       nullif(json_merge_patch(labels, '{"exported_instance": null, "exported_job": null, "http_method": null,
           "http_route": null, "http_status_code": null, "instance": null, "job": null, "service_name": null,
           "span_kind": null, "span_name": null, "status_code": null, "le": null}')::VARCHAR, '{}') AS other_labels
FROM samples
