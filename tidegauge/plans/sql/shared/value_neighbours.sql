-- Each point's nearest others among the 40 that are closest in value order.
WITH placed AS (SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value, point_id) AS place
                FROM ${finite_points})
SELECT own.point_id, other.point_id AS neighbour, other.value - own.value AS shift,
       row_number() OVER (PARTITION BY own.point_id ORDER BY abs(other.value - own.value), abs(apart),
           apart) AS nearness
FROM (SELECT *, unnest(range(-20, 21)) AS apart FROM placed) own
JOIN placed other ON other.metric = own.metric AND other.place = own.place + apart
WHERE apart <> 0
