-- uses: cases, clean_accounts, kyc_features
WITH segments AS (
    FROM (
        SELECT screener, scored_on, score, label, age_band, tipo_de_documento, provincia_ok
        FROM cases JOIN clean_accounts USING (cuenta) JOIN kyc_features USING (cuenta)
    ) UNPIVOT INCLUDE NULLS (segment FOR dimension IN (age_band, tipo_de_documento, provincia_ok))
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM segments
    WINDOW rising AS (PARTITION BY screener, scored_on, dimension, segment ORDER BY score)
)
SELECT screener, scored_on, dimension, segment, count(*) AS n_cases,
    count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (score >= 0.5) AS n_flagged,
    avg((score >= 0.5)::INTEGER) FILTER (label = 1) AS recall,
    avg((score >= 0.5)::INTEGER) FILTER (label = 0) AS false_positive_rate,
    (avg(mean_rank) FILTER (label = 1) - (n_positive + 1) / 2) / nullif(n_cases - n_positive, 0)
        AS roc_auc
FROM ranked
GROUP BY screener, scored_on, dimension, segment
