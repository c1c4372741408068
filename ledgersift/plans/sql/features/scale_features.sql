-- uses: master_values, time_split
WITH scales AS (
    SELECT feature, avg(value) AS mean, stddev_pop(value) AS sd, min(value) AS low,
        max(value) - min(value) AS width, median(value) AS middle,
        quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
    FROM master_values JOIN time_split USING (cuenta)
    WHERE split = 'train'
    GROUP BY feature
)
SELECT cuenta, feature, value AS raw_value,
    (value - mean) / if(sd = 0, 1, sd) AS standard_value,
    (value - low) / if(width = 0, 1, width) AS minmax_value,
    (value - middle) / if(iqr = 0, 1, iqr) AS robust_value
FROM master_values LEFT JOIN scales USING (feature)
WHERE cuenta IS NOT NULL
    AND feature IN ('age_years', 'balance_2025_12_31', 'n_transactions', 'gross_volume')
