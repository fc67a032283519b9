SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value),
       CASE WHEN regexp_full_match(http_status_code, '[0-9]+') THEN try_cast(http_status_code AS DOUBLE) END AS status
FROM metric_points
