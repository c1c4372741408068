-- uses: clean_transactions
SELECT cuenta,
    count(*) AS n_transactions,
    count(*) FILTER (is_credit) AS n_credits,
    count(*) FILTER (is_debit) AS n_debits,
    sum(greatest(signed_amount, 0)) AS total_credit,
    sum(least(signed_amount, 0)) AS total_debit,
    sum(abs(efecbruto)) AS gross_volume,
    avg(abs(efecbruto)) AS mean_abs_amount,
    max(abs(efecbruto)) AS max_abs_amount,
    min(fecoper) AS first_tx_date,
    max(fecoper) AS last_tx_date,
    count(DISTINCT desmovefec) AS n_unique_descriptions,
    total_credit + total_debit AS net_flow,
    last_tx_date - first_tx_date AS tx_window_days,
    DATE '2025-12-31' - last_tx_date AS days_since_last_tx,
    count(*) FILTER (tx_category = 'bizum') AS n_tx_bizum,
    count(*) FILTER (tx_category = 'transfer') AS n_tx_transfer,
    count(*) FILTER (tx_category = 'interest') AS n_tx_interest,
    count(*) FILTER (tx_category = 'salary') AS n_tx_salary,
    count(*) FILTER (tx_category = 'opening') AS n_tx_opening,
    count(*) FILTER (tx_category = 'investment') AS n_tx_investment,
    count(*) FILTER (tx_category = 'seizure') AS n_tx_seizure,
    count(*) FILTER (tx_category = 'card') AS n_tx_card,
    count(*) FILTER (tx_category = 'fee') AS n_tx_fee,
    count(*) FILTER (tx_category = 'other') AS n_tx_other
FROM clean_transactions
WHERE cuenta IS NOT NULL
GROUP BY cuenta
