-- uses: clean_transactions
SELECT date_trunc('week', fecoper)::DATE AS week_start, tx_category,
    count(*) FILTER (NOT late) AS n_transactions, count(*) FILTER (late) AS n_late,
    sum(if(late, 0, greatest(signed_amount, 0))) AS total_credit,
    sum(if(late, 0, least(signed_amount, 0))) AS total_debit
FROM (SELECT *, delivered_on - fecoper > 14 AS late FROM clean_transactions)
GROUP BY ALL
