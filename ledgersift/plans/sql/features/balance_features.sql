-- uses: daily_balances
WITH calendar AS (
    SELECT cuenta, first_day + unnest(range(DATE '2026-01-01' - first_day))::INTEGER AS day
    FROM (
        SELECT cuenta, min(fecoper) AS first_day
        FROM daily_balances
        WHERE closing_balance IS NOT NULL
        GROUP BY cuenta
    )
), every_day AS (
    SELECT c.cuenta, round(closing_balance, 6) AS balance
    FROM calendar c ASOF JOIN daily_balances b ON c.cuenta = b.cuenta AND c.day >= b.fecoper
)
SELECT cuenta, count(*) AS n_days, min(balance) AS min_balance, max(balance) AS max_balance,
    avg(balance) AS mean_balance, avg((balance < 100)::INTEGER) AS low_balance_share
FROM every_day
GROUP BY cuenta
