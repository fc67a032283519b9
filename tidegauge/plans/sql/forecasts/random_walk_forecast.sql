SELECT metric, ts, horizon, total AS actual, forecast
FROM ${split_sums} JOIN (SELECT metric, total AS forecast FROM ${split_sums} WHERE horizon = 0) USING (metric)
                         WHERE horizon > 0
