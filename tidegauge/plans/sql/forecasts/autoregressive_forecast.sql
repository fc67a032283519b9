WITH sums AS (SELECT *, lag(change) OVER (PARTITION BY metric ORDER BY ts) AS earlier FROM ${split_sums}),
fits AS (
    SELECT metric, arg_max(total, ts) AS last_total, arg_max(change, ts) AS last_change,
           CASE WHEN sum(earlier ** 2) >= 1e-12 THEN greatest(-1, least(1, sum(change * earlier) / sum(earlier ** 2)))
                ELSE 0 END AS phi
    FROM sums WHERE horizon <= 0 GROUP BY metric HAVING count(*) >= 2
)
SELECT metric, ts, horizon, total AS actual,
       last_total + last_change * sum(phi ** horizon) OVER (PARTITION BY metric ORDER BY horizon) AS forecast, phi
FROM sums JOIN fits USING (metric) WHERE horizon > 0
