SELECT metric, column_name, count(number) AS present, avg(number) AS mean, stddev_samp(number) AS sd,
       min(number) AS min_value,
       quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.5) AS median, quantile_cont(number, 0.75) AS q3,
       max(number) AS max_value
FROM (SELECT metric, unnest(['value', 'http_status_code']) AS column_name, unnest([value, status]) AS number
      FROM ${points_with_nulls})
GROUP BY ALL
