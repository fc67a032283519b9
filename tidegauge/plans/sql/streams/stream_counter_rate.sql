SELECT series_ref, ts, samples, rate FROM ${counter_rate} WHERE second(ts) = 0
