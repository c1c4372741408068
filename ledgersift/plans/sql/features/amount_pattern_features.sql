-- uses: postings
WITH amounts AS (
    SELECT cuenta, round(abs(efecbruto)::VARCHAR::DECIMAL(38, 10), 2) AS amount,
        count(*) OVER (PARTITION BY cuenta, amount) AS n_same
    FROM postings
)
SELECT cuenta, count(*) AS n_transactions, count(DISTINCT amount) AS n_distinct_amounts,
    max(n_same) / count(*) AS top_amount_share,
    avg((amount > 0 AND amount % 50 = 0)::INTEGER) AS round_share,
    avg((
        amount >= 900 AND amount < 1000 OR amount >= 2700 AND amount < 3000
        OR amount >= 9000 AND amount < 10000
    )::INTEGER) AS near_limit_share
FROM amounts
GROUP BY cuenta
