-- uses: postings
SELECT cuenta, start_date, count(*) AS n_transactions, count(DISTINCT fecoper) AS active_days,
    count(*) FILTER (tx_category = 'bizum') AS n_tx_bizum,
    count(*) FILTER (tx_category = 'transfer') AS n_tx_transfer,
    round(sum(credit), 2) AS total_credit, round(sum(debit), 2) AS total_debit,
    max(abs(efecbruto)) AS max_abs_amount
FROM (SELECT *, min(fecoper) OVER (PARTITION BY cuenta) AS start_date FROM postings)
WHERE fecoper <= start_date + 29 AND start_date + 29 <= DATE '2025-12-31'
GROUP BY cuenta, start_date
