-- uses: master_dataset, verdicts
SELECT cuenta, first_tx_date, label, CASE
    WHEN first_tx_date < DATE '2025-01-01' THEN 'train'
    WHEN first_tx_date < DATE '2025-07-01' THEN 'validation'
    WHEN first_tx_date IS NOT NULL THEN 'test'
END AS split
FROM master_dataset LEFT JOIN verdicts USING (cuenta)
WHERE cuenta IS NOT NULL
