-- uses: postings
WITH gaps AS (
    SELECT *, fecoper - lag(fecoper) OVER (PARTITION BY cuenta ORDER BY fecoper) AS gap FROM postings
), numbered AS (
    SELECT *, count(if(gap > 3, 1, NULL)) OVER (PARTITION BY cuenta ORDER BY fecoper) AS burst
    FROM gaps
)
SELECT cuenta, min(fecoper) AS start_date, max(fecoper) AS end_date, count(*) AS n_transactions,
    sum(credit) AS total_credit, sum(debit) AS total_debit,
    min(fecoper) - lag(max(fecoper)) OVER (PARTITION BY cuenta ORDER BY burst) AS idle_days_before
FROM numbered
GROUP BY cuenta, burst
