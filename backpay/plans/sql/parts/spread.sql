avg(v) AS mean_$1, stddev_samp(v) AS stddev_$1, min(v) AS min_$1, quantile_cont(v, 0.25) AS q1_$1,
median(v) AS median_$1, quantile_cont(v, 0.75) AS q3_$1, max(v) AS max_$1
