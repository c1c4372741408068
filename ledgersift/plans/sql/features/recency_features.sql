-- uses: clean_accounts, postings
SELECT cuenta,
    DATE '2025-12-31' - max(fecoper) AS days_since_tx,
    DATE '2025-12-31' - max(fecoper) FILTER (is_credit) AS days_since_credit,
    DATE '2025-12-31' - max(fecoper) FILTER (is_debit) AS days_since_debit,
    DATE '2025-12-31' - max(fecoper) FILTER (tx_category = 'salary') AS days_since_salary
FROM clean_accounts LEFT JOIN postings USING (cuenta)
WHERE cuenta IS NOT NULL
GROUP BY cuenta
