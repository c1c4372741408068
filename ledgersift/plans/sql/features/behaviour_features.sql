-- uses: postings
SELECT cuenta, count(*) AS n_transactions, count(DISTINCT fecoper) AS active_days,
    abs(sum(debit)) / nullif(sum(credit), 0) AS debit_credit_ratio,
    median(abs(efecbruto)) AS median_amount, stddev_pop(abs(efecbruto)) AS sd_amount,
    avg((tx_category = 'bizum')::INTEGER) AS share_bizum,
    avg((tx_category = 'transfer')::INTEGER) AS share_transfer,
    avg((tx_category = 'interest')::INTEGER) AS share_interest,
    avg((tx_category = 'salary')::INTEGER) AS share_salary,
    avg((tx_category = 'opening')::INTEGER) AS share_opening,
    avg((tx_category = 'investment')::INTEGER) AS share_investment,
    avg((tx_category = 'seizure')::INTEGER) AS share_seizure,
    avg((tx_category = 'card')::INTEGER) AS share_card,
    avg((tx_category = 'fee')::INTEGER) AS share_fee,
    avg((tx_category = 'other')::INTEGER) AS share_other
FROM postings
GROUP BY cuenta
