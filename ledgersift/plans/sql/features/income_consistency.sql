-- uses: kyc_features, postings
WITH accounts AS (
    SELECT cuenta, profession, stated_income, coalesce((
        SELECT round(sum(credit), 2) FROM postings p
        WHERE p.cuenta = k.cuenta AND year(fecoper) = 2025
    ), 0) AS inflow
    FROM kyc_features k
)
SELECT *, inflow / nullif(stated_income, 0) AS income_ratio,
    if(profession IS NULL, NULL, median(inflow) OVER (PARTITION BY profession)) AS peer_median,
    if(profession IS NULL, NULL, cume_dist() OVER (PARTITION BY profession ORDER BY inflow))
        AS peer_percentile
FROM accounts
