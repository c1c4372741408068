-- The numeric master columns, one row per account and column, with the account's label.
-- uses: master_dataset, verdicts
WITH numbers AS (
    SELECT cuenta,
        COLUMNS('^(balance_|age_|n_|total_|gross_|mean_|max_|net_|tx_window|days_)')::DOUBLE
    FROM master_dataset
)
SELECT cuenta, feature, value, label
FROM (FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (cuenta)))))
LEFT JOIN verdicts USING (cuenta)
