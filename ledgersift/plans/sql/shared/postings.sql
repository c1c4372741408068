-- The transactions that features may see, with their amounts by direction and in cents.
-- uses: clean_transactions
SELECT *, greatest(signed_amount, 0) AS credit, least(signed_amount, 0) AS debit,
    (round(signed_amount::VARCHAR::DECIMAL(38, 10), 2) * 100)::BIGINT AS cents
FROM clean_transactions
WHERE cuenta IS NOT NULL AND fecoper <= DATE '2025-12-31'
