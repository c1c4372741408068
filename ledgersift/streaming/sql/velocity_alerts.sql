-- uses: clean_transactions
WITH flows AS (
    SELECT cuenta, fecoper, round(signed_amount::VARCHAR::DECIMAL(38, 10), 2) AS amount
    FROM clean_transactions
    WHERE cuenta IS NOT NULL
), weeks AS (
    SELECT DISTINCT cuenta, fecoper, count(if(amount > 0, 1, NULL)) OVER recent AS n_inflows,
        sum(greatest(amount, 0)) OVER recent AS came_in, -sum(least(amount, 0)) OVER recent AS went_out
    FROM flows
    WINDOW recent AS (PARTITION BY cuenta ORDER BY fecoper RANGE INTERVAL 6 DAYS PRECEDING)
)
SELECT cuenta, fecoper, n_inflows, came_in::DOUBLE AS inflow, went_out::DOUBLE AS outflow
FROM weeks
WHERE n_inflows >= 5 AND went_out * 10 >= came_in * 9
