-- uses: postings
SELECT cuenta, snapshot_date, count(*) AS n_transactions, sum(credit) AS total_credit,
    sum(debit) AS total_debit, max(abs(efecbruto)) AS max_abs_amount,
    count(DISTINCT desmovefec) AS n_unique_descriptions,
    count(*) FILTER (last_day(fecoper) = snapshot_date) AS n_in_month,
    snapshot_date - max(fecoper) AS days_since_last_tx
FROM (SELECT last_day(make_date(2025, m, 1)) AS snapshot_date FROM range(1, 13) months(m))
JOIN postings ON fecoper <= snapshot_date AND delivered_on <= snapshot_date
GROUP BY cuenta, snapshot_date
