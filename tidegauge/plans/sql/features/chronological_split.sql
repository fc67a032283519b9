SELECT *, row_number() OVER (pool ORDER BY ts, point_id) AS pos,
       CASE WHEN pos <= 4 * count(*) OVER pool // 5 THEN 'train' ELSE 'test' END AS split
FROM ${finite_points} WINDOW pool AS (PARTITION BY metric)
