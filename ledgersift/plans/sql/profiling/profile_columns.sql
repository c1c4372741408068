-- uses: master_values
SELECT feature AS column_name, count(value) AS n_values, count(*) - count(value) AS n_nulls,
    count(DISTINCT round(value, 6)) AS n_distinct, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean, stddev_samp(value) AS sd, quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
FROM master_values
GROUP BY feature
