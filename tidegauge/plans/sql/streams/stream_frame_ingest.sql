SELECT datasource_uid, metric, date_trunc('hour', ts) AS hour_ts, count(*) AS points,
       count(*) - count(value) AS missing,
       count(DISTINCT response_id) AS responses, sum(value) AS value_sum
FROM ${flatten_frames} WHERE ref_id = 'A' GROUP BY ALL
