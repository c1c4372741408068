-- uses: master_dataset
WITH train AS (FROM master_dataset WHERE first_tx_date < DATE '2025-01-01'), fills AS (
    SELECT median(age_years) AS age, median(mean_abs_amount) AS amount,
        avg(balance_2025_12_31) AS balance, (
            SELECT provincia_ok FROM train WHERE provincia_ok IS NOT NULL
            GROUP BY provincia_ok ORDER BY count(*) DESC, provincia_ok LIMIT 1
        ) AS province
    FROM train
)
SELECT cuenta, coalesce(m.age_years, age) AS age_years,
    coalesce(m.mean_abs_amount, amount) AS mean_abs_amount,
    coalesce(m.balance_2025_12_31, balance) AS balance_2025_12_31,
    coalesce(m.provincia_ok, province) AS provincia_ok, coalesce(m.os, 'unknown') AS os,
    (m.age_years IS NULL AND age IS NOT NULL)::INTEGER
        + (m.mean_abs_amount IS NULL AND amount IS NOT NULL)::INTEGER
        + (m.balance_2025_12_31 IS NULL AND balance IS NOT NULL)::INTEGER
        + (m.provincia_ok IS NULL AND province IS NOT NULL)::INTEGER
        + (m.os IS NULL)::INTEGER AS n_imputed
FROM master_dataset m, fills
WHERE cuenta IS NOT NULL
