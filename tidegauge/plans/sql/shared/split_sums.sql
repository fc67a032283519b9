SELECT metric, ts, total, total - lag(total) OVER buckets AS change,
       (row_number() OVER buckets - 4 * count(*) OVER (PARTITION BY metric) // 5)::INT AS horizon
FROM ${resample_sum} WINDOW buckets AS (PARTITION BY metric ORDER BY ts)
