-- uses: clean_accounts, postings
WITH days AS (SELECT cuenta, fecoper, sum(signed_amount) AS net_amount FROM postings GROUP BY ALL)
SELECT d.*, balance_2025_12_31 - coalesce((
    SELECT sum(net_amount) FROM days later WHERE later.cuenta = d.cuenta AND later.fecoper > d.fecoper
), 0) AS closing_balance
FROM days d JOIN clean_accounts USING (cuenta)
