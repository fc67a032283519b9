SELECT point_id, metric, series_id, ts, value,
       CASE WHEN regexp_full_match(http_status_code, '[0-9eE.+-]+|[+-]?(?i:inf)')
            THEN try_cast(http_status_code AS DOUBLE) END AS status,
       CASE WHEN regexp_full_match(le, '[0-9eE.+-]+|[+-]?(?i:inf)') THEN try_cast(le AS DOUBLE) END AS bucket_bound
FROM metric_points WHERE isfinite(value)
