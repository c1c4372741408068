-- uses: clean_transactions
SELECT coalesce(period, 'all') AS month, coalesce(category, 'all') AS tx_category,
    count(*) AS n_transactions, count(DISTINCT cuenta) AS n_accounts,
    sum(greatest(signed_amount, 0)) AS total_credit, sum(least(signed_amount, 0)) AS total_debit,
    sum(abs(efecbruto)) AS gross_volume
FROM (SELECT *, strftime(fecoper, '%Y-%m') AS period, tx_category AS category FROM clean_transactions)
GROUP BY CUBE (period, category)
HAVING count(*) > 0
