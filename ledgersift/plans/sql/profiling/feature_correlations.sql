-- uses: master_values
WITH ranked AS (
    SELECT cuenta, feature, round(value, 6) AS x, CASE WHEN value IS NOT NULL THEN
        rank() OVER (PARTITION BY feature ORDER BY x NULLS LAST)
            + (count(*) OVER (PARTITION BY feature, x) - 1) / 2
    END AS r
    FROM master_values
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS n_rows,
    if(isfinite(corr(a.r, b.r)), corr(a.x, b.x), NULL) AS pearson,
    if(isfinite(corr(a.r, b.r)), corr(a.r, b.r), NULL) AS rank_correlation
FROM ranked a JOIN ranked b ON a.cuenta IS NOT DISTINCT FROM b.cuenta AND a.feature < b.feature
GROUP BY ALL
