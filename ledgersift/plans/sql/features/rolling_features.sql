-- uses: postings
SELECT d.cuenta, d.fecoper,
    count(*) FILTER (p.fecoper > d.fecoper - 7) AS n_7d,
    sum(credit) FILTER (p.fecoper > d.fecoper - 7) AS credit_7d,
    sum(debit) FILTER (p.fecoper > d.fecoper - 7) AS debit_7d,
    count(*) AS n_30d, sum(credit) AS credit_30d, sum(debit) AS debit_30d
FROM (SELECT DISTINCT cuenta, fecoper FROM postings) d
JOIN postings p ON p.cuenta = d.cuenta AND p.fecoper BETWEEN d.fecoper - 29 AND d.fecoper
GROUP BY d.cuenta, d.fecoper
